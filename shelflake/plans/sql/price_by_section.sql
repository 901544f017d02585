-- uses: gold_ml_price_features
SELECT breadcrumb_section, median(price) AS median_price, avg(price) AS mean_price, count(*) AS product_count,
       row_number() OVER (ORDER BY mean_price DESC, breadcrumb_section)::INT AS price_rank
FROM gold_ml_price_features
GROUP BY breadcrumb_section
