-- uses: usable_responses
SELECT response_id, endpoint, product_id AS commodity_id,
       try_cast(if(endpoint = 'productDetail', regexp_extract(body ->> '$.data.id', '^-?[0-9]+$'),
                   regexp_extract(body ->> '$.self.href', 'commodities/([0-9]+)/', 1)) AS BIGINT) AS body_product_id,
       if(body_product_id IS NULL, 'missing', 'different') AS problem
FROM usable_responses
WHERE endpoint IN ('productDetail', 'reviewStats', 'reviews') AND body_product_id IS DISTINCT FROM product_id
