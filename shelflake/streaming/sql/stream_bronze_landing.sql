-- uses: landed_attempts
SELECT * EXCLUDE (session_id) FROM landed_attempts
