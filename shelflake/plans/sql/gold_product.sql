-- uses: silver_product, silver_review_stats, dated_reviews
SELECT product_id, products.name, price, breadcrumb_section, avg_rating, review_count, complaint_rate,
       coalesce(reviews, 0) AS collected_reviews, coalesce(likes, 0)::BIGINT AS total_likes,
       collected_avg_rating, last_review_at
FROM silver_product AS products
LEFT JOIN silver_review_stats USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS reviews, sum(like_count) AS likes,
                  avg(rating) AS collected_avg_rating, max(written_at) AS last_review_at
           FROM dated_reviews GROUP BY product_id) USING (product_id)
