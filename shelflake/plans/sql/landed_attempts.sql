-- The attempts that bronze would store, in bronze's form.
-- uses: trimmed_attempts, session_tokens
SELECT attempt_id, commodity_id, source_url, endpoint,
       CASE endpoint
           WHEN 'reviews' THEN printf('{"limit":100,"offset":%d}', coalesce(page_offset, 0))
           WHEN 'reviewStats' THEN printf('{"ucik":"%s","pgrik":"%s"}', coalesce(ucik, ''), coalesce(pgrik, ''))
           ELSE '{}' END AS request_params,
       CASE WHEN is_valid OR body = '' THEN http_status END AS http_status,
       CASE WHEN is_valid THEN nullif(body, 'null') END AS raw_response,
       fetched_at AS scraped_at, batch_id, session_id
FROM trimmed_attempts LEFT JOIN session_tokens USING (session_id)
WHERE is_valid OR endpoint != 'reviews'
