-- Every parameter with a name and a first value, in every detail response.
-- uses: usable_responses
WITH parameter_groups AS (
    SELECT response_id, unnest(items) AS item, generate_subscripts(items, 1) AS group_no
    FROM (SELECT response_id, json_extract(body, '$.data.parameterGroups[*]') AS items
          FROM usable_responses WHERE endpoint = 'productDetail')
), parameters AS (
    SELECT response_id, group_no, unnest(items) AS item, generate_subscripts(items, 1) AS param_no
    FROM (SELECT response_id, group_no, json_extract(item, '$.params[*]') AS items FROM parameter_groups)
)
SELECT response_id, group_no::INT AS group_no, param_no::INT AS param_no,
       item ->> '$.name' AS param_name, item ->> '$.values[0].desc' AS param_value
FROM parameters
WHERE param_name IS NOT NULL AND param_value IS NOT NULL
