-- uses: gold_ml_price_features
WITH products AS (
    SELECT *, product_id % 5 = 0 AS is_test, if(is_test, NULL, price) AS known FROM gold_ml_price_features
), levels AS (
    SELECT product_id, is_test, price,
           [count(known) OVER (), count(known) OVER one, count(known) OVER two, count(known) OVER three] AS sizes,
           [median(known) OVER (), median(known) OVER one, median(known) OVER two, median(known) OVER three]
               AS medians
    FROM products
    WINDOW one AS (PARTITION BY breadcrumb_section),
           two AS (PARTITION BY breadcrumb_section, breadcrumb_category),
           three AS (PARTITION BY breadcrumb_section, breadcrumb_category, breadcrumb_subcategory)
)
SELECT product_id, is_test, price,
       CASE WHEN sizes[4] >= 5 THEN 3 WHEN sizes[3] >= 5 THEN 2 WHEN sizes[2] >= 5 THEN 1 ELSE 0 END AS depth,
       sizes[depth + 1] AS peer_count, medians[depth + 1] AS predicted_price
FROM levels
