-- uses: waiting_visits, bronze_ingest
SELECT url, count(*) FILTER (is_loaded) > 0 AS processed, min(session_id) FILTER (is_loaded) AS session_id,
       (SELECT count(*) FROM bronze_ingest WHERE source_url = url) AS bronze_rows,
       count(*) FILTER (NOT is_complete) AS incomplete_visits
FROM url_queue LEFT JOIN waiting_visits ON source_url = url
WHERE NOT url_queue.processed AND commodity_id IS NOT NULL
GROUP BY url
