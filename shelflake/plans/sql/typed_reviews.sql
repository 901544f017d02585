-- Every review on every page as typed columns.
-- uses: usable_responses
WITH pages AS (
    SELECT response_id, product_id, scraped_at, body ->> '$.self.href' AS href,
           json_extract(body, '$.value[*]') AS items
    FROM usable_responses WHERE endpoint = 'reviews'
), elements AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS position FROM pages
)
SELECT response_id, position::INT AS review_no, product_id,
       item ->> 'name' AS author,
       try_cast(regexp_extract(item ->> 'rating', '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
                AS DOUBLE) AS rating,
       item ->> 'description' AS review_text,
       item ->> 'reviewDate' AS review_date,
       CASE WHEN json_type(item, '$.positives') = 'ARRAY' THEN item ->> '$.positives[*]' END AS pros,
       CASE WHEN json_type(item, '$.negatives') = 'ARRAY' THEN item ->> '$.negatives[*]' END AS cons,
       try_cast(regexp_extract(item ->> 'likeCount', '^-?[0-9]+$') AS INT) AS like_count,
       CASE item ->> 'isTranslated' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_translated,
       item ->> 'commodityName' AS product_name,
       scraped_at, href
FROM elements
