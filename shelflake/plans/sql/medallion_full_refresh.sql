-- uses: silver_product, silver_review_stats, silver_review, gold_ml_price_features
SELECT 'silver_product' AS table_name, count(*) AS row_count, count(DISTINCT product_id) AS product_count
FROM silver_product
UNION ALL SELECT 'silver_review_stats', count(*), count(DISTINCT product_id) FROM silver_review_stats
UNION ALL SELECT 'silver_review', count(*), count(DISTINCT product_id) FROM silver_review
UNION ALL SELECT 'gold_ml_price_features', count(*), count(DISTINCT product_id) FROM gold_ml_price_features
