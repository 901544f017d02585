-- All visits of the addresses that the queue waits for, and which of them gets loaded.
SELECT session_id, source_url, min(fetched_at) AS started_at, bool_or(endpoint = 'productDetail') AS is_complete,
       session_id = min(session_id) FILTER (is_complete) OVER (PARTITION BY source_url) AS is_loaded
FROM fetch_attempts
WHERE source_url IN (SELECT url FROM url_queue WHERE NOT processed AND commodity_id IS NOT NULL)
GROUP BY session_id, source_url
