-- Reviews with the instant at which they were written.
-- uses: silver_review
SELECT *, CASE WHEN regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|$)')
               THEN try_cast(review_date AS TIMESTAMPTZ) END AS written_at
FROM silver_review
