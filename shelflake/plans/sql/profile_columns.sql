-- uses: gold_ml_price_features
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM gold_ml_price_features) ON COLUMNS(*)
    INTO NAME column_name VALUE non_null_count
), types AS (
    UNPIVOT (SELECT typeof(min(COLUMNS(*))) FROM gold_ml_price_features) ON COLUMNS(*)
    INTO NAME column_name VALUE sql_type
)
SELECT column_name,
       CASE sql_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(sql_type) END AS data_type,
       non_null_count, (SELECT count(*) FROM gold_ml_price_features) - non_null_count AS null_count,
       row_number() OVER (ORDER BY non_null_count, column_name)::INT AS null_rank
FROM filled JOIN types USING (column_name)
