-- Every detail response as typed columns.
-- uses: usable_responses, detail_parameters
WITH details AS (
    SELECT response_id, product_id, scraped_at, body -> '$.data' AS doc,
           '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$' AS number, '^-?[0-9]+$' AS whole
    FROM usable_responses WHERE endpoint = 'productDetail'
), first_values AS (
    SELECT * FROM detail_parameters
    QUALIFY row_number() OVER (PARTITION BY response_id, param_name ORDER BY group_no, param_no) = 1
), spec_maps AS (
    SELECT response_id, map_from_entries(list((param_name, param_value) ORDER BY group_no, param_no)) AS specs
    FROM first_values GROUP BY response_id
)
SELECT product_id,
       doc ->> 'name' AS name,
       doc ->> 'code' AS code,
       doc ->> 'catalog_number' AS catalog_number,
       try_cast(regexp_extract(doc ->> 'gaPrice', number) AS DOUBLE) AS price,
       try_cast(regexp_extract(doc ->> 'cpriceNoCurrency', number) AS DOUBLE) AS original_price,
       try_cast(regexp_extract(doc ->> 'categoryId', whole) AS INT) AS category_id,
       doc ->> 'categoryName' AS category,
       doc ->> 'gaCategory' AS parent_category,
       try_cast(regexp_extract(doc ->> 'rating', number) AS DOUBLE) AS rating,
       try_cast(regexp_extract(doc ->> 'ratingCount', whole) AS INT) AS rating_count,
       try_cast(regexp_extract(doc ->> 'sales', whole) AS INT) AS sales,
       doc ->> 'warranty' AS warranty,
       CASE doc ->> 'is_in_stock' WHEN 'true' THEN true WHEN 'false' THEN false END AS in_stock,
       doc ->> 'avail' AS availability,
       doc ->> 'spec' AS spec_summary,
       doc ->> 'eshop' AS eshop,
       try_cast(regexp_extract(doc ->> 'producerId', whole) AS INT) AS producer_id,
       CASE WHEN original_price > 0 THEN (original_price - price) / original_price * 100 END AS discount_pct,
       doc ->> '$.breadcrumb[0].category.name' AS breadcrumb_section,
       doc ->> '$.breadcrumb[1].category.name' AS breadcrumb_category,
       doc ->> '$.breadcrumb[2].category.name' AS breadcrumb_subcategory,
       specs, response_id, scraped_at, doc
FROM details LEFT JOIN spec_maps USING (response_id)
