-- The histogram of prices on the linear and on the logarithmic scale.
-- uses: gold_ml_price_features
WITH scaled AS (
    SELECT unnest(['linear', 'log']) AS scale, unnest([price, log10(price)]) AS x FROM gold_ml_price_features
), bounds AS (
    SELECT scale, if(min(x) = max(x), 0.5, 0) AS padding, min(x) - padding AS lo, max(x) + padding AS hi
    FROM scaled GROUP BY scale
), counts AS (
    SELECT scale, least(floor((x - lo) / (hi - lo) * 50), 49)::INT AS bin_no, count(*) AS size
    FROM scaled JOIN bounds USING (scale) GROUP BY scale, bin_no
)
SELECT scale, bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, coalesce(size, 0) AS product_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM bounds) LEFT JOIN counts USING (scale, bin_no)
