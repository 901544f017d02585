-- uses: latest_reviews
SELECT * EXCLUDE (href) FROM latest_reviews
