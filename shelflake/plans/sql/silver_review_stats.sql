-- uses: typed_stats
SELECT * EXCLUDE (response_id, scraped_at, href) FROM typed_stats
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, response_id DESC) = 1
