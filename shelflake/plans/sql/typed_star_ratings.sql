-- Every element of the star ratings, in every statistics response.
-- uses: usable_responses
SELECT response_id,
       try_cast(regexp_extract(item ->> 'value', '^-?[0-9]+$') AS INT) AS star,
       try_cast(regexp_extract(item ->> 'count', '^-?[0-9]+$') AS INT) AS star_count
FROM (SELECT response_id, unnest(json_extract(body, '$.ratings[*]')) AS item
      FROM usable_responses WHERE endpoint = 'reviewStats')
