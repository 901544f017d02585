-- uses: silver_review
SELECT lower(written) AS word, count(*) AS occurrences, count(DISTINCT review) AS review_count
FROM (SELECT row_number() OVER () AS review, unnest(regexp_extract_all(review_text, '\pL+')) AS written
      FROM silver_review)
GROUP BY word
