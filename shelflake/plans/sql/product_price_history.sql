-- uses: typed_details
WITH compared AS (
    SELECT *, row_number() OVER scrapes AS position, count(*) OVER (PARTITION BY product_id) AS total,
           position = 1 OR price IS DISTINCT FROM lag(price) OVER scrapes
               OR original_price IS DISTINCT FROM lag(original_price) OVER scrapes
               OR in_stock IS DISTINCT FROM lag(in_stock) OVER scrapes AS differs
    FROM typed_details
    WINDOW scrapes AS (PARTITION BY product_id ORDER BY scraped_at, response_id)
)
SELECT product_id, (row_number() OVER versions)::INT AS version_no, price, original_price, in_stock,
       scraped_at AS valid_from, lead(scraped_at) OVER versions AS valid_to,
       coalesce(lead(position) OVER versions, total + 1) - position AS observation_count
FROM compared
WHERE differs
WINDOW versions AS (PARTITION BY product_id ORDER BY position)
