-- uses: profile_columns, profile_price_describe, profile_price_hist, corr_matrix, price_by_section
-- uses: price_by_eshop, price_by_rating_box, warranty_top10, profile_logprice_hist
WITH results (report, item, figures) AS (
    SELECT 'profile_columns', column_name, to_json({non_null_count: non_null_count, null_count: null_count,
                                                    null_rank: null_rank})
    FROM profile_columns
    UNION ALL SELECT 'profile_price_describe', '', to_json(result) FROM profile_price_describe AS result
    UNION ALL SELECT 'profile_price_hist', bin_no::VARCHAR, to_json(result) FROM profile_price_hist AS result
    UNION ALL SELECT 'profile_logprice_hist', bin_no::VARCHAR, to_json(result) FROM profile_logprice_hist AS result
    UNION ALL SELECT 'corr_matrix', column_a || '|' || column_b, to_json(result) FROM corr_matrix AS result
    UNION ALL SELECT 'price_by_section', breadcrumb_section, to_json(result) FROM price_by_section AS result
    UNION ALL SELECT 'price_by_eshop', eshop, to_json(result) FROM price_by_eshop AS result
    UNION ALL SELECT 'price_by_rating_box', rating_bucket, to_json(result) FROM price_by_rating_box AS result
    UNION ALL SELECT 'warranty_top10', warranty, to_json(result) FROM warranty_top10 AS result
)
SELECT report, item, measure, try_cast(figures ->> measure AS DOUBLE) AS amount
FROM (SELECT *, unnest(json_keys(figures)) AS measure FROM results)
WHERE measure NOT IN ('bin_no', 'column_a', 'column_b', 'breadcrumb_section', 'eshop', 'rating_bucket', 'warranty')
