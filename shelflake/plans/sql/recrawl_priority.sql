-- uses: typed_details, product_price_history
WITH seen AS (
    SELECT product_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen FROM typed_details GROUP BY ALL
), changed AS (
    SELECT product_id, count(*) - 1 AS change_count FROM product_price_history GROUP BY ALL
), rated AS (
    SELECT product_id, last_seen, change_count,
           (change_count + 1) / ((epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000 + 30)
               * ((epoch_us(max(last_seen) OVER ()) - epoch_us(last_seen)) / 86400000000) AS expected_changes
    FROM seen JOIN changed USING (product_id)
)
SELECT *, row_number() OVER (ORDER BY expected_changes DESC, product_id)::INT AS place
FROM rated
QUALIFY place <= 20000
