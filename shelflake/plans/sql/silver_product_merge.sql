-- uses: typed_details, silver_product
SELECT *
FROM silver_product
JOIN (SELECT product_id,
             CASE WHEN min(scraped_at) >= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'inserted'
                  WHEN max(scraped_at) >= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'updated'
                  ELSE 'kept' END AS merge_action
      FROM typed_details GROUP BY product_id) USING (product_id)
