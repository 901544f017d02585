-- uses: latest_details
SELECT product_id,
       CASE WHEN json_type(doc, '$.imgs') = 'ARRAY'
            THEN [url FOR url IN (doc ->> '$.imgs[*].url') IF url IS NOT NULL] END AS image_urls,
       try_cast(regexp_extract(
           coalesce(doc ->> '$.priceInfoV3.vatRate', doc ->> '$.priceInfoV2.vatRate', doc ->> '$.priceInfo.vatRate'),
           '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS DOUBLE) AS vat_rate,
       CASE coalesce(doc ->> '$.priceInfoV3.instalments', doc ->> '$.priceInfoV2.instalments',
                     doc ->> '$.priceInfo.instalments')
           WHEN 'true' THEN true WHEN 'false' THEN false END AS has_instalments,
       try_cast(regexp_extract(doc ->> 'discussionPostCount', '^-?[0-9]+$') AS INT) AS discussion_posts
FROM latest_details
