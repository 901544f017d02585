-- uses: sitemap_expand
SELECT url, processed,
       coalesce(commodity_id, try_cast(coalesce(nullif(regexp_extract(url, '-d([0-9]+)\.htm', 1), ''),
                                                regexp_extract(url, 'dq=([0-9]+)', 1)) AS BIGINT)) AS commodity_id,
       is_new
FROM (SELECT url, processed, commodity_id, false AS is_new FROM url_queue
      UNION ALL
      SELECT url, false, NULL, true FROM sitemap_expand ANTI JOIN url_queue USING (url))
