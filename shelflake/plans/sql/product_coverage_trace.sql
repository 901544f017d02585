-- uses: sitemap_locs, queue_fill_ids, latest_details
WITH listed AS (
    SELECT DISTINCT try_cast(coalesce(nullif(regexp_extract(loc, '-d([0-9]+)\.htm', 1), ''),
                                      regexp_extract(loc, 'dq=([0-9]+)', 1)) AS BIGINT) AS product_id, true AS is_listed
    FROM sitemap_locs WHERE kind = 'urlset'
)
SELECT product_id, is_listed IS NOT NULL AS is_listed, is_queued IS NOT NULL AS is_queued,
       scraped_at AS detail_scraped_at,
       CASE WHEN response_id IS NULL
                THEN CASE WHEN is_scraped THEN 'no_detail' WHEN is_queued THEN 'not_scraped' ELSE 'not_queued' END
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'withdrawn'
            WHEN coalesce(price, 0) <= 0 THEN 'no_price'
            WHEN breadcrumb_section IS NULL THEN 'no_section'
            ELSE 'in_gold' END AS verdict
FROM listed
FULL JOIN (SELECT DISTINCT commodity_id AS product_id, true AS is_queued FROM queue_fill_ids) USING (product_id)
FULL JOIN (SELECT DISTINCT commodity_id AS product_id, true AS is_scraped FROM bronze_raw_responses) USING (product_id)
LEFT JOIN latest_details USING (product_id)
WHERE product_id IS NOT NULL
