-- uses: paged_responses
WITH pages AS (
    SELECT *, try_cast(regexp_extract(body ->> '$.paging.size', '^-?[0-9]+$') AS INT) AS size
    FROM paged_responses WHERE endpoint = 'reviews'
), totals AS (
    SELECT product_id, greatest(first(size ORDER BY scraped_at DESC, response_id DESC), 0) AS review_total
    FROM (SELECT DISTINCT commodity_id AS product_id FROM bronze_raw_responses) LEFT JOIN pages USING (product_id)
    GROUP BY product_id
), needed AS (
    SELECT product_id, unnest(range(0, greatest(review_total, 1), 100))::INT AS page_offset, review_total
    FROM totals
)
SELECT * FROM needed ANTI JOIN pages ON pages.product_id = needed.product_id AND requested_offset = page_offset
