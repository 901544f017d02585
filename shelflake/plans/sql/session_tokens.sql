SELECT session_id, strftime(timezone('UTC', started_at), '%Y%m%dT%H%M%SZ') AS batch_id,
       regexp_extract(coalesce(home_html, ''), 'ucik=(u_[a-z0-9_]+)', 1) AS ucik,
       regexp_extract(coalesce(home_html, ''), 'pgrik=(p_[a-z0-9_]+)', 1) AS pgrik
FROM crawl_sessions
