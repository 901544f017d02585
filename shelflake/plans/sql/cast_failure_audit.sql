-- uses: usable_responses
WITH fields (endpoint, field, kind) AS (
    VALUES ('productDetail', 'gaPrice', 'double'), ('productDetail', 'cpriceNoCurrency', 'double'),
           ('productDetail', 'rating', 'double'), ('productDetail', 'sales', 'int'),
           ('productDetail', 'producerId', 'int'), ('productDetail', 'categoryId', 'int'),
           ('productDetail', 'is_in_stock', 'boolean'),
           ('reviewStats', 'ratingAverage', 'double'), ('reviewStats', 'recommendationRate', 'double'),
           ('reviewStats', 'ratingCount', 'int'), ('reviewStats', 'reviewCount', 'int'),
           ('reviews', 'rating', 'double'), ('reviews', 'likeCount', 'int'),
           ('reviews', 'isTranslated', 'boolean')
), objects AS (
    SELECT endpoint, response_id,
           unnest(CASE endpoint WHEN 'productDetail' THEN [json_extract(body, '$.data')]
                                WHEN 'reviews' THEN json_extract(body, '$.value[*]') ELSE [body] END) AS item
    FROM usable_responses
), judged AS (
    SELECT endpoint, field, response_id, item ->> field AS written,
           CASE kind
               WHEN 'double' THEN regexp_full_match(written, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
               WHEN 'int' THEN regexp_full_match(written, '-?[0-9]+') AND try_cast(written AS INT) IS NOT NULL
               ELSE written IN ('true', 'false') END AS fits
    FROM fields LEFT JOIN objects USING (endpoint)
)
SELECT endpoint, field, count(response_id) - count(written) AS absent_count,
       count(written) FILTER (fits) AS readable_count, count(written) FILTER (NOT fits) AS unfit_count
FROM judged
GROUP BY endpoint, field
