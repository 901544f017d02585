-- uses: sitemap_locs
SELECT url, processed, commodity_id, false AS is_new FROM url_queue
UNION ALL
SELECT DISTINCT loc, false,
       try_cast(coalesce(nullif(regexp_extract(loc, '-d([0-9]+)\.htm', 1), ''),
                         regexp_extract(loc, 'dq=([0-9]+)', 1)) AS BIGINT),
       true
FROM sitemap_locs ANTI JOIN url_queue ON url = loc
WHERE kind = 'urlset'
