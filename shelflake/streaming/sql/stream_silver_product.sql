-- uses: latest_details
SELECT * EXCLUDE (doc) FROM latest_details
