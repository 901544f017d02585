-- uses: usable_responses, typed_details, typed_stats, typed_reviews
WITH runs (run_no, ends_at) AS (
    VALUES (1, TIMESTAMPTZ '2026-04-01 00:00:00+00'), (2, TIMESTAMPTZ 'infinity')
), products AS (
    SELECT * FROM runs JOIN typed_details ON scraped_at < ends_at
    QUALIFY row_number() OVER (PARTITION BY run_no, product_id ORDER BY scraped_at DESC, response_id DESC) = 1
), reviews AS (
    SELECT * FROM runs JOIN typed_reviews ON scraped_at < ends_at
    QUALIFY row_number() OVER (PARTITION BY run_no, author, review_date, product_name
                               ORDER BY scraped_at DESC, response_id DESC, review_no) = 1
), records AS (
    SELECT run_no, 'silver_product' AS output_name, product_id FROM products
    UNION ALL SELECT DISTINCT run_no, 'silver_review_stats', product_id
              FROM runs JOIN typed_stats ON scraped_at < ends_at
    UNION ALL SELECT run_no, 'silver_review', product_id FROM reviews
    UNION ALL SELECT run_no, unnest(['gold_ml_price_features', 'gold_csv']), product_id
              FROM products WHERE price > 0 AND breadcrumb_section IS NOT NULL
    UNION ALL SELECT run_no, 'jsonl_' || endpoint, product_id FROM runs JOIN usable_responses ON scraped_at < ends_at
), outputs AS (
    SELECT run_no, unnest(['silver_product', 'silver_review_stats', 'silver_review', 'gold_ml_price_features',
                           'gold_csv', 'jsonl_productDetail', 'jsonl_reviewStats', 'jsonl_reviews']) AS output_name
    FROM runs
)
SELECT run_no, output_name, count(product_id) AS row_count,
       if(output_name LIKE 'jsonl%', NULL, count(DISTINCT product_id)) AS product_count
FROM outputs LEFT JOIN records USING (run_no, output_name)
GROUP BY run_no, output_name
