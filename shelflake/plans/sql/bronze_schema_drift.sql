-- uses: usable_responses
WITH objects AS (
    SELECT response_id, endpoint, scraped_at, '' AS prefix, body AS item FROM usable_responses
    UNION ALL
    SELECT response_id, endpoint, scraped_at, 'data.', body -> '$.data' FROM usable_responses
)
SELECT endpoint, prefix || member.key AS field,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number'
                        WHEN 'UBIGINT' THEN 'number' ELSE lower(member.type) END AS json_type,
       count(DISTINCT response_id) AS response_count, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM objects, json_each(item) AS member
WHERE json_type(item) = 'OBJECT'
GROUP BY ALL
