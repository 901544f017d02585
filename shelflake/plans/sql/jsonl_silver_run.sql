-- uses: dump_bodies, jsonl_silver_products, jsonl_silver_review_stats, jsonl_silver_reviews
SELECT 'products' AS table_name, count(*) AS input_lines,
       count(*) - (SELECT count(*) FROM dump_bodies WHERE endpoint = 'productDetail') AS rejected_lines,
       (SELECT count(*) FROM jsonl_silver_products) AS row_count
FROM product_detail_lines
UNION ALL
SELECT 'review_stats', count(*), count(*) - (SELECT count(*) FROM dump_bodies WHERE endpoint = 'reviewStats'),
       (SELECT count(*) FROM jsonl_silver_review_stats)
FROM review_stats_lines
UNION ALL
SELECT 'reviews', count(*), count(*) - (SELECT count(*) FROM dump_bodies WHERE endpoint = 'reviews'),
       (SELECT count(*) FROM jsonl_silver_reviews)
FROM review_page_lines
