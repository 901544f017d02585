-- uses: typed_details
WITH observations AS (
    SELECT *, date_trunc('month', timezone('UTC', scraped_at))::DATE AS observed_in FROM typed_details
), states AS (
    SELECT month_start, observed_in, breadcrumb_section, price, in_stock
    FROM (SELECT DISTINCT observed_in AS month_start FROM observations)
    JOIN observations ON observed_in <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, product_id ORDER BY scraped_at DESC, response_id DESC) = 1
)
SELECT month_start, breadcrumb_section, count(*) AS product_count, count(*) FILTER (in_stock) AS in_stock_count,
       count(*) FILTER (observed_in = month_start) AS refreshed_count, median(price) AS median_price
FROM states
WHERE price > 0 AND breadcrumb_section IS NOT NULL
GROUP BY month_start, breadcrumb_section
