-- uses: gold_ml_price_features
SELECT warranty, count(*) AS product_count, row_number() OVER (ORDER BY count(*) DESC, warranty)::INT AS place
FROM gold_ml_price_features
WHERE warranty IS NOT NULL
GROUP BY warranty
QUALIFY place <= 10
