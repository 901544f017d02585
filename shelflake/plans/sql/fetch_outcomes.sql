-- uses: trimmed_attempts
SELECT session_id, endpoint,
       CASE WHEN body IS NULL THEN 'network_error' WHEN body = '' THEN 'empty'
            WHEN NOT is_valid THEN 'bad_json' WHEN body = 'null' THEN 'json_null'
            WHEN http_status = 200 THEN 'ok' ELSE 'http_error' END AS outcome,
       count(*) AS attempt_count, count(*) FILTER (attempt_no > 1) AS retry_count
FROM trimmed_attempts
GROUP BY ALL
