SELECT url, processed, created_at, coalesce(commodity_id, found) AS commodity_id,
       commodity_id IS NULL AND found IS NOT NULL AS was_filled
FROM (SELECT *, try_cast(coalesce(nullif(regexp_extract(url, '-d([0-9]+)\.htm', 1), ''),
                                  regexp_extract(url, 'dq=([0-9]+)', 1)) AS BIGINT) AS found
      FROM url_queue)
