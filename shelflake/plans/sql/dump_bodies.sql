-- The lines of all dumps that are JSON objects, shaped like responses.
SELECT line_no AS response_id, NULL::BIGINT AS product_id, endpoint, NULL::TIMESTAMPTZ AS scraped_at,
       try_cast(line AS JSON) AS body
FROM (SELECT *, 'productDetail' AS endpoint FROM product_detail_lines
      UNION ALL SELECT *, 'reviewStats' FROM review_stats_lines
      UNION ALL SELECT *, 'reviews' FROM review_page_lines)
WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
