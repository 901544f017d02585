-- Every id takes the least label among its neighbours until nothing changes.
-- uses: latest_details
WITH RECURSIVE mentions AS (
    SELECT product_id, try_cast(regexp_extract(written, '^-?[0-9]+$') AS BIGINT) AS variant_id
    FROM (SELECT product_id, unnest(doc ->> '$.variantGroups[*].variants[*].id') AS written FROM latest_details)
    WHERE variant_id IS NOT NULL
), links (node, neighbour) AS (
    SELECT product_id, variant_id FROM mentions UNION SELECT variant_id, product_id FROM mentions
), labels (node, family_id) USING KEY (node) AS (
    SELECT node, node FROM (SELECT node FROM links UNION SELECT product_id FROM latest_details)
    UNION ALL
    SELECT neighbour, min(labels.family_id)
    FROM labels JOIN links USING (node) JOIN recurring.labels AS known ON known.node = neighbour
    WHERE labels.family_id < known.family_id
    GROUP BY neighbour
)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM latest_details JOIN labels ON node = product_id
