-- uses: silver_product
WITH products AS (
    SELECT *, count(*) OVER (PARTITION BY breadcrumb_section, breadcrumb_category) AS category_size
    FROM silver_product
), value_counts AS (
    SELECT breadcrumb_section, breadcrumb_category, category_size, param_name, param_value, count(*) AS size
    FROM (SELECT *, unnest(map_keys(specs)) AS param_name, unnest(map_values(specs)) AS param_value FROM products)
    GROUP BY ALL
)
SELECT breadcrumb_section, breadcrumb_category, param_name, sum(size)::BIGINT AS product_count,
       sum(size) / category_size AS coverage, count(*) AS distinct_values,
       first(param_value ORDER BY size DESC, param_value) AS top_value
FROM value_counts
GROUP BY breadcrumb_section, breadcrumb_category, param_name, category_size
