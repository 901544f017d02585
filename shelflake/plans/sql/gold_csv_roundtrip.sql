-- uses: gold_ml_price_features
SELECT * FROM gold_ml_price_features
