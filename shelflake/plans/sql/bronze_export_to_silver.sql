-- uses: typed_details, typed_stats, latest_reviews
WITH products AS (
    SELECT try_cast(regexp_extract(doc ->> 'id', '^-?[0-9]+$') AS BIGINT) AS named_id, name, price, true AS is_detail
    FROM typed_details WHERE named_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY named_id ORDER BY scraped_at DESC, response_id DESC) = 1
), stats AS (
    SELECT try_cast(regexp_extract(href, 'commodities/([0-9]+)/', 1) AS BIGINT) AS named_id, avg_rating,
           review_count, true AS is_stats
    FROM typed_stats WHERE named_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY named_id ORDER BY scraped_at DESC, response_id DESC) = 1
), reviews AS (
    SELECT try_cast(regexp_extract(href, 'commodities/([0-9]+)/', 1) AS BIGINT) AS named_id, like_count,
           true AS is_review
    FROM latest_reviews
)
SELECT named_id AS product_id, count(is_detail) > 0 AS has_detail, count(is_stats) > 0 AS has_stats,
       max(name) AS name, max(price) AS price, max(avg_rating) AS avg_rating, max(review_count) AS review_count,
       count(is_review) AS collected_reviews, coalesce(sum(like_count), 0)::BIGINT AS total_likes
FROM (FROM products UNION ALL BY NAME FROM stats UNION ALL BY NAME FROM reviews)
GROUP BY named_id
