-- uses: latest_details
WITH mentions AS (
    SELECT product_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS place
    FROM (SELECT product_id, json_extract(doc, '$.related_commodity[*]') AS items FROM latest_details)
), links AS (
    SELECT product_id, try_cast(regexp_extract(item ->> 'id', '^-?[0-9]+$') AS BIGINT) AS related_id, place,
           try_cast(regexp_extract(item ->> 'price', '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
                    AS DOUBLE) AS listed_price
    FROM mentions
    WHERE related_id != product_id
    QUALIFY row_number() OVER (PARTITION BY product_id, related_id ORDER BY place) = 1
)
SELECT links.*, target.product_id IS NOT NULL AS is_scraped, target.price AS current_price,
       target.breadcrumb_section AS related_section
FROM links LEFT JOIN latest_details AS target ON target.product_id = related_id
