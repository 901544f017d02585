-- uses: typed_stats
SELECT response_id, product_id, name, avg_rating, rating_count, review_count, recommendation_rate,
       purchase_count_text, complaint_rate, complaint_description
FROM typed_stats
