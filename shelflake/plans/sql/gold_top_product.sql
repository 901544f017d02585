-- uses: gold_ml_price_features
SELECT product_id, breadcrumb_section, breadcrumb_category,
       row_number() OVER (
           PARTITION BY breadcrumb_section, breadcrumb_category ORDER BY sales DESC, product_id)::INT AS place,
       name, price, sales, avg_rating
FROM gold_ml_price_features
WHERE sales IS NOT NULL
QUALIFY place <= 10
