SELECT created_at::DATE AS queued_on, count(*) AS url_count,
       count(*) FILTER (processed) AS processed_count,
       count(commodity_id) FILTER (NOT processed) AS ready_count,
       count(*) FILTER (NOT processed AND commodity_id IS NULL) AS blocked_count,
       count(*) - count(processed) AS unknown_count,
       count(*) - count(commodity_id) AS missing_id_count,
       count(DISTINCT commodity_id) AS product_count
FROM url_queue
GROUP BY queued_on
