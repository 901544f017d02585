-- uses: silver_review
SELECT product_id,
       row_number() OVER (
           PARTITION BY product_id
           ORDER BY like_count DESC NULLS LAST, review_date NULLS LAST, author NULLS LAST, product_name NULLS LAST
       )::INT AS place,
       author, review_date, product_name, rating, like_count, review_text
FROM silver_review
WHERE review_text != ''
QUALIFY place <= 3
