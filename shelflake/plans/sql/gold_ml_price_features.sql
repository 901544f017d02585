-- uses: silver_product, silver_review_stats
SELECT product_id, price, products.name, breadcrumb_section, breadcrumb_category, breadcrumb_subcategory,
       producer_id, eshop, sales, warranty, spec_summary, rating, in_stock,
       review_count, avg_rating, recommendation_rate, complaint_rate
FROM silver_product AS products LEFT JOIN silver_review_stats USING (product_id)
WHERE price > 0 AND breadcrumb_section IS NOT NULL
