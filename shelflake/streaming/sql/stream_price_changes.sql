-- uses: typed_details
SELECT response_id, product_id, scraped_at AS changed_at,
       lag(price) OVER (PARTITION BY product_id ORDER BY scraped_at, response_id) AS old_price,
       price AS new_price, (new_price - old_price) / old_price * 100 AS change_pct
FROM typed_details
WHERE price > 0
QUALIFY old_price != new_price
