-- uses: silver_review_stats, silver_review
SELECT product_id, review_count AS reported_reviews, avg_rating AS reported_rating,
       coalesce(size, 0) AS collected_reviews, collected_rating,
       CASE sign(collected_reviews - review_count) WHEN -1 THEN 'short' WHEN 0 THEN 'complete'
                                                   WHEN 1 THEN 'surplus' ELSE 'unknown' END AS verdict
FROM silver_review_stats
FULL JOIN (SELECT product_id, count(*) AS size, avg(rating) AS collected_rating
           FROM silver_review GROUP BY product_id) USING (product_id)
