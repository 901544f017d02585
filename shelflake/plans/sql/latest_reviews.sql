-- Each review's first copy on the latest page that shows it, cleaned.
-- uses: typed_reviews
SELECT product_id, author, rating,
       trim(regexp_replace(review_text, '[[:space:]]+', ' ', 'g'), ' ') AS review_text,
       review_date, pros, cons,
       coalesce(array_to_string(pros, '; '), '') AS pros_text,
       coalesce(array_to_string(cons, '; '), '') AS cons_text,
       like_count, is_translated, product_name, href
FROM typed_reviews
QUALIFY row_number() OVER (
    PARTITION BY author, review_date, product_name ORDER BY scraped_at DESC, response_id DESC, review_no) = 1
