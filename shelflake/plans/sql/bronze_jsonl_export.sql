-- uses: bronze_validation
SELECT endpoint, count(*) FILTER (verdict = 'ok') AS line_count, count(*) FILTER (verdict != 'ok') AS skipped_rows
FROM (VALUES ('productDetail'), ('reviewStats'), ('reviews')) AS endpoints (endpoint)
LEFT JOIN bronze_validation USING (endpoint)
GROUP BY endpoint
