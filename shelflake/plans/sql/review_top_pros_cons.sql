-- uses: silver_review, silver_product
WITH reviews AS MATERIALIZED (
    SELECT row_number() OVER () AS review, breadcrumb_section, pros, cons
    FROM silver_review LEFT JOIN silver_product USING (product_id)
), phrases AS (
    SELECT *, lower(regexp_replace(item, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS phrase
    FROM (SELECT review, breadcrumb_section, 'pro' AS side, unnest(pros) AS item FROM reviews
          UNION ALL SELECT review, breadcrumb_section, 'con', unnest(cons) FROM reviews)
)
SELECT breadcrumb_section, side,
       row_number() OVER (
           PARTITION BY breadcrumb_section, side ORDER BY count(DISTINCT review) DESC, phrase)::INT AS place,
       phrase, count(DISTINCT review) AS review_count
FROM phrases
WHERE phrase != ''
GROUP BY breadcrumb_section, side, phrase
QUALIFY place <= 10
