-- Each product's latest detail response.
-- uses: typed_details
SELECT * FROM typed_details
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, response_id DESC) = 1
