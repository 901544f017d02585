-- uses: gold_ml_price_features
SELECT * FROM gold_ml_price_features ORDER BY product_id LIMIT 5
