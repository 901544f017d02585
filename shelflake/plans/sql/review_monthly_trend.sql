-- uses: dated_reviews, silver_product
SELECT breadcrumb_section, date_trunc('month', timezone('UTC', written_at))::DATE AS month_start,
       count(*) AS review_count, count(nullif(review_text, '')) AS text_count,
       count(*) FILTER (is_translated) AS translated_count, avg(dated_reviews.rating) AS mean_rating
FROM dated_reviews LEFT JOIN silver_product USING (product_id)
GROUP BY breadcrumb_section, month_start
