-- uses: trimmed_attempts
SELECT session_id, source_url, count(*) AS attempt_count,
       count(DISTINCT page_offset) FILTER (endpoint = 'reviews' AND http_status = 200 AND is_valid) AS review_pages,
       bool_or(endpoint = 'productDetail') AS is_complete,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at
FROM trimmed_attempts
GROUP BY session_id, source_url
