SELECT batch_id, endpoint, count(*) AS response_count,
       count(*) FILTER (http_status = 200 AND json_valid(raw_response)) AS usable_count,
       count(*) - count(http_status) AS no_status_count, count(DISTINCT commodity_id) AS product_count,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM bronze_raw_responses
GROUP BY batch_id, endpoint
