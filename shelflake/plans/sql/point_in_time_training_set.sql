-- uses: typed_details, typed_stats
WITH stats AS (
    SELECT * FROM typed_stats
    QUALIFY row_number() OVER (PARTITION BY product_id, scraped_at ORDER BY response_id DESC) = 1
)
SELECT seen.response_id, seen.scraped_at, seen.product_id, price, seen.name, breadcrumb_section,
       breadcrumb_category, breadcrumb_subcategory, producer_id, eshop, sales, warranty, spec_summary, rating,
       in_stock, review_count, avg_rating, recommendation_rate, complaint_rate,
       stats.response_id AS stats_response_id, stats.scraped_at AS stats_scraped_at
FROM typed_details AS seen
ASOF LEFT JOIN stats ON seen.product_id = stats.product_id AND seen.scraped_at >= stats.scraped_at
WHERE price > 0 AND breadcrumb_section IS NOT NULL
