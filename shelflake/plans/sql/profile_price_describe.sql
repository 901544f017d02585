-- uses: gold_ml_price_features
SELECT count(*) AS product_count, avg(price) AS mean_price, stddev_samp(price) AS std_price,
       min(price) AS min_price, quantile_cont(price, 0.25) AS q1_price, median(price) AS median_price,
       quantile_cont(price, 0.75) AS q3_price, max(price) AS max_price
FROM gold_ml_price_features
