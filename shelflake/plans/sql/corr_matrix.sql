-- uses: gold_ml_price_features
WITH names AS (
    SELECT ['price', 'sales', 'rating', 'review_count', 'avg_rating', 'recommendation_rate', 'complaint_rate']
               AS columns
), cells AS (
    SELECT product_id, unnest((SELECT columns FROM names)) AS name,
           unnest([price, sales, rating, review_count, avg_rating, recommendation_rate, complaint_rate]) AS x
    FROM gold_ml_price_features
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS size,
           CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 THEN corr(a.x, b.x) END AS correlation
    FROM cells AS a JOIN cells AS b USING (product_id)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY a.name, b.name
)
SELECT column_a, column_b, coalesce(size, 0) AS pair_count, correlation
FROM (SELECT column_a, unnest(columns) AS column_b FROM (SELECT *, unnest(columns) AS column_a FROM names))
LEFT JOIN measured USING (column_a, column_b)
