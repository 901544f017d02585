-- uses: gold_ml_price_features
SELECT eshop, median(price) AS median_price, count(*) AS product_count,
       row_number() OVER (ORDER BY median_price DESC, eshop)::INT AS price_rank
FROM gold_ml_price_features
WHERE eshop IS NOT NULL
GROUP BY eshop
