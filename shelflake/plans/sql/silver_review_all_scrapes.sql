-- uses: typed_reviews
SELECT * EXCLUDE (scraped_at, href) FROM typed_reviews
