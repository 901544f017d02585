-- uses: silver_product, silver_review_stats, dated_reviews
WITH rules AS (
    SELECT 'silver_product' AS table_name,
           unnest(['has_name', 'has_section', 'has_positive_price', 'discount_is_not_negative', 'rating_is_0_to_5'])
               AS rule, unnest(range(1, 6)) AS position
    UNION ALL
    SELECT 'silver_review_stats', unnest(['product_is_known', 'rating_is_0_to_5', 'recommendation_rate_is_0_to_1',
                                          'stars_add_up_to_rating_count']), unnest(range(1, 5))
    UNION ALL
    SELECT 'silver_review', unnest(['product_is_known', 'rating_is_1_to_5', 'has_readable_date']), unnest(range(1, 4))
), judged AS (
    SELECT 'silver_product' AS table_name,
           [name IS NOT NULL AND trim(name, ' ') != '', breadcrumb_section IS NOT NULL, (price > 0) IS TRUE,
            discount_pct >= 0, rating BETWEEN 0 AND 5] AS outcomes
    FROM silver_product
    UNION ALL
    SELECT 'silver_review_stats',
           [product_id IN (SELECT product_id FROM silver_product), avg_rating BETWEEN 0 AND 5,
            recommendation_rate BETWEEN 0 AND 1,
            list_sum([0, stars_1, stars_2, stars_3, stars_4, stars_5]) = rating_count]
    FROM silver_review_stats
    UNION ALL
    SELECT 'silver_review',
           [product_id IN (SELECT product_id FROM silver_product), rating BETWEEN 1 AND 5, written_at IS NOT NULL]
    FROM dated_reviews
)
SELECT table_name, rule, count(outcomes[position]) AS checked_rows,
       count(*) FILTER (WHERE NOT outcomes[position]) AS failed_rows,
       failed_rows / nullif(checked_rows, 0) AS failure_rate
FROM rules LEFT JOIN judged USING (table_name)
GROUP BY table_name, rule
