SELECT id AS response_id, commodity_id AS product_id, endpoint,
       CASE WHEN endpoint NOT IN ('productDetail', 'reviewStats', 'reviews') THEN 'unknown_endpoint'
            WHEN http_status IS NULL THEN 'no_status' WHEN http_status != 200 THEN 'bad_status'
            WHEN raw_response IS NULL THEN 'no_body' WHEN json_valid(raw_response) THEN 'ok'
            ELSE 'bad_json' END AS verdict
FROM bronze_raw_responses
