-- uses: dump_bodies as usable_responses, latest_reviews
SELECT try_cast(regexp_extract(href, 'commodities/([0-9]+)/', 1) AS BIGINT) AS product_id,
       author, rating, review_text, pros_text AS pros, cons_text AS cons, review_date, like_count,
       is_translated, product_name
FROM latest_reviews
