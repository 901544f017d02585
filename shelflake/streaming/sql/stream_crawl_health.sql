SELECT timezone('UTC', date_trunc('hour', timezone('UTC', scraped_at))) AS hour_start, endpoint,
       count(*) AS response_count, count(*) - count(raw_response) FILTER (http_status = 200) AS failed_count,
       count(*) FILTER (http_status = 429) AS throttled_count, failed_count / response_count AS failure_rate
FROM bronze_raw_responses
GROUP BY hour_start, endpoint
