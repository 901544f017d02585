-- Bronze rows with status 200 and valid JSON.
SELECT id AS response_id, commodity_id AS product_id, endpoint, scraped_at, request_params,
       try_cast(raw_response AS JSON) AS body
FROM bronze_raw_responses
WHERE http_status = 200 AND json_valid(raw_response)
