SELECT url, commodity_id, row_number() OVER (ORDER BY created_at NULLS LAST, url)::INT AS place
FROM url_queue
WHERE NOT processed AND commodity_id IS NOT NULL
QUALIFY place <= 20000
