-- The usable responses once the crawler log has been appended to bronze.
-- uses: usable_responses as earlier_responses, bronze_ingest
SELECT * FROM earlier_responses
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM bronze_raw_responses) + row_number() OVER (ORDER BY attempt_id),
       commodity_id, endpoint, scraped_at, request_params, try_cast(raw_response AS JSON)
FROM bronze_ingest
WHERE http_status = 200 AND raw_response IS NOT NULL
