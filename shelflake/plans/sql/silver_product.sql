-- uses: latest_details
SELECT * EXCLUDE (response_id, scraped_at, doc) FROM latest_details
