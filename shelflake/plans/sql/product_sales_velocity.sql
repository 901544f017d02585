-- uses: typed_details
SELECT product_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS observation_count,
       last(sales ORDER BY scraped_at, response_id)::BIGINT - first(sales ORDER BY scraped_at, response_id)
           AS units_sold,
       units_sold / ((epoch_us(last_seen) - epoch_us(first_seen)) / 86400e6) AS units_per_day
FROM typed_details
WHERE sales IS NOT NULL
GROUP BY product_id
HAVING epoch_us(last_seen) - epoch_us(first_seen) >= 86400e6
