SELECT url, created_at, row_number() OVER (ORDER BY created_at NULLS LAST, url)::INT AS place
FROM url_queue
WHERE NOT processed
QUALIFY place <= 50
