SELECT url, if(done, true, processed) AS processed, created_at, commodity_id,
       done AND processed IS NOT TRUE AS was_marked
FROM (SELECT *, url IN (SELECT source_url FROM bronze_raw_responses WHERE endpoint = 'productDetail') AS done
      FROM url_queue)
