-- uses: dump_bodies as usable_responses, typed_stats
SELECT * EXCLUDE (response_id, scraped_at, href)
FROM (SELECT * REPLACE (try_cast(regexp_extract(href, 'commodities/([0-9]+)/', 1) AS BIGINT) AS product_id)
      FROM typed_stats)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY response_id DESC) = 1
