-- Every statistics response as typed columns.
-- uses: usable_responses, typed_star_ratings
WITH responses AS (
    SELECT *, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$' AS number, '^-?[0-9]+$' AS whole
    FROM usable_responses WHERE endpoint = 'reviewStats'
), stars AS (
    SELECT response_id,
           sum(star_count) FILTER (star = 1)::BIGINT AS stars_1,
           sum(star_count) FILTER (star = 2)::BIGINT AS stars_2,
           sum(star_count) FILTER (star = 3)::BIGINT AS stars_3,
           sum(star_count) FILTER (star = 4)::BIGINT AS stars_4,
           sum(star_count) FILTER (star = 5)::BIGINT AS stars_5
    FROM typed_star_ratings GROUP BY response_id
)
SELECT product_id,
       body ->> 'name' AS name,
       try_cast(regexp_extract(body ->> 'ratingAverage', number) AS DOUBLE) AS avg_rating,
       try_cast(regexp_extract(body ->> 'ratingCount', whole) AS INT) AS rating_count,
       try_cast(regexp_extract(body ->> 'reviewCount', whole) AS INT) AS review_count,
       try_cast(regexp_extract(body ->> 'recommendationRate', number) AS DOUBLE) AS recommendation_rate,
       body ->> 'purchaseCountFormatted' AS purchase_count_text,
       CASE body ->> 'showPurchaseCount' WHEN 'true' THEN true WHEN 'false' THEN false END AS show_purchase_count,
       try_cast(regexp_extract(body ->> '$.complaint.rate', number) AS DOUBLE) AS complaint_rate,
       body ->> '$.complaint.description' AS complaint_description,
       stars_1, stars_2, stars_3, stars_4, stars_5, response_id, scraped_at,
       body ->> '$.self.href' AS href
FROM responses LEFT JOIN stars USING (response_id)
