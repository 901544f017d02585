-- uses: dump_bodies as usable_responses, typed_details
SELECT * EXCLUDE (response_id, scraped_at, doc)
         RENAME (in_stock AS is_in_stock, availability AS availability_text)
FROM (SELECT * REPLACE (try_cast(regexp_extract(doc ->> 'id', '^-?[0-9]+$') AS BIGINT) AS product_id)
      FROM typed_details)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY response_id DESC) = 1
