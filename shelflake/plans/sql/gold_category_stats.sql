-- uses: gold_ml_price_features
SELECT (3 - bit_count(grouping(breadcrumb_section, breadcrumb_category, breadcrumb_subcategory)))::INT AS depth,
       breadcrumb_section, breadcrumb_category, breadcrumb_subcategory,
       count(*) AS product_count, count(*) FILTER (in_stock) AS in_stock_count,
       count(DISTINCT producer_id) AS producer_count, avg(price) AS mean_price, median(price) AS median_price,
       coalesce(sum(sales), 0)::BIGINT AS total_sales
FROM gold_ml_price_features
GROUP BY ROLLUP (breadcrumb_section, breadcrumb_category, breadcrumb_subcategory)
HAVING count(*) > 0
