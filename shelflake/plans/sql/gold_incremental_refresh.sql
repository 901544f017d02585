-- uses: typed_details, typed_stats, gold_ml_price_features
WITH old_products AS (
    SELECT * FROM typed_details WHERE scraped_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, response_id DESC) = 1
), old_stats AS (
    SELECT * EXCLUDE (name) FROM typed_stats WHERE scraped_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, response_id DESC) = 1
), old_features AS (
    SELECT product_id, price, name, breadcrumb_section, breadcrumb_category, breadcrumb_subcategory,
           producer_id, eshop, sales, warranty, spec_summary, rating, in_stock,
           review_count, avg_rating, recommendation_rate, complaint_rate
    FROM old_products LEFT JOIN old_stats USING (product_id)
    WHERE price > 0 AND breadcrumb_section IS NOT NULL
)
SELECT *, if(product_id IN (SELECT product_id FROM old_features), 'update', 'insert') AS change_type
FROM (SELECT * FROM gold_ml_price_features EXCEPT SELECT * FROM old_features)
UNION ALL
SELECT *, 'delete' FROM old_features ANTI JOIN gold_ml_price_features USING (product_id)
