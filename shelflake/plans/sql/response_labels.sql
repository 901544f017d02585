SELECT id AS response_id, commodity_id AS product_id, endpoint,
       coalesce(try_cast(raw_response AS JSON) ->> if(endpoint = 'reviewStats', '$.name', '$.data.name'), '?')
           AS label
FROM bronze_raw_responses
WHERE endpoint IN ('productDetail', 'reviewStats')
