-- uses: typed_reviews, silver_review
SELECT silver_review.*, merge_action
FROM silver_review
JOIN (SELECT to_json([author, review_date, product_name])::VARCHAR AS review,
             CASE WHEN min(scraped_at) >= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'inserted'
                  WHEN max(scraped_at) >= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'updated'
                  ELSE 'kept' END AS merge_action
      FROM typed_reviews GROUP BY review) ON review = to_json([author, review_date, product_name])::VARCHAR
