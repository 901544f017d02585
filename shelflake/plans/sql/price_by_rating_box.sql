-- uses: gold_ml_price_features
WITH buckets (rating_bucket, low, high) AS (
    VALUES ('(0, 2]', 0, 2), ('(2, 3]', 2, 3), ('(3, 4]', 3, 4), ('(4, 4.5]', 4, 4.5), ('(4.5, 5]', 4.5, 5)
), placed AS (
    SELECT rating_bucket, price,
           quantile_cont(price, 0.25) OVER bucket AS q1, quantile_cont(price, 0.75) OVER bucket AS q3,
           price BETWEEN q1 - (1.5 * (q3 - q1) + 1e-6) AND q3 + (1.5 * (q3 - q1) + 1e-6) AS is_inside
    FROM buckets LEFT JOIN gold_ml_price_features ON rating > low AND rating <= high
    WINDOW bucket AS (PARTITION BY rating_bucket)
)
SELECT rating_bucket, count(price) AS product_count, min(q1) AS q1_price, median(price) AS median_price,
       min(q3) AS q3_price, min(price) FILTER (is_inside) AS whisker_low,
       max(price) FILTER (is_inside) AS whisker_high, count(price) FILTER (NOT is_inside) AS outlier_count
FROM placed
GROUP BY rating_bucket
