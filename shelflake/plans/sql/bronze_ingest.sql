-- uses: landed_attempts, waiting_visits
SELECT landed_attempts.* EXCLUDE (session_id) REPLACE (started_at AS scraped_at)
FROM landed_attempts JOIN waiting_visits USING (session_id, source_url)
WHERE is_loaded
