-- uses: gold_ml_price_features
SELECT product_id, breadcrumb_section, breadcrumb_category, price,
       quantile_cont(price, 0.25) OVER peers AS q1_price, quantile_cont(price, 0.75) OVER peers AS q3_price,
       CASE WHEN q1_price - price > 1.5 * (q3_price - q1_price) + 1e-6 THEN 'low'
            WHEN price - q3_price > 1.5 * (q3_price - q1_price) + 1e-6 THEN 'high' END AS side
FROM gold_ml_price_features
WINDOW peers AS (PARTITION BY breadcrumb_section, breadcrumb_category)
QUALIFY side IS NOT NULL
