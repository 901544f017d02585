-- uses: silver_review
SELECT * FROM silver_review
