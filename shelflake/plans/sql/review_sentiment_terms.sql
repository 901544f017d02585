-- uses: silver_review
WITH uses AS (
    SELECT rating, unnest(list_distinct([lower(written) FOR written IN flatten(
               [regexp_extract_all(part, '\pL+') FOR part IN list_concat([review_text], pros, cons)])])) AS word
    FROM silver_review
)
SELECT word, count(*) FILTER (rating >= 4) AS positive_reviews, count(*) FILTER (rating <= 2) AS negative_reviews,
       ln((positive_reviews + 1) / (SELECT count(*) + 2 FROM silver_review WHERE rating >= 4))
           - ln((negative_reviews + 1) / (SELECT count(*) + 2 FROM silver_review WHERE rating <= 2)) AS log_ratio
FROM uses
GROUP BY word
HAVING positive_reviews + negative_reviews >= 5
