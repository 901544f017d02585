-- uses: typed_details, latest_details
WITH compared AS (
    SELECT product_id, price, original_price,
           (SELECT min(seen.price) FROM typed_details AS seen
            WHERE seen.product_id = offer.product_id AND seen.price > 0 AND seen.price != offer.price
              AND epoch_us(offer.scraped_at) - epoch_us(seen.scraped_at) <= 30 * 86400000000) AS lowest_prior_price
    FROM latest_details AS offer
    WHERE price > 0 AND original_price > price
)
SELECT *, CASE WHEN lowest_prior_price >= original_price THEN 'confirmed'
               WHEN lowest_prior_price > price THEN 'overstated'
               WHEN lowest_prior_price < price THEN 'price_raised'
               ELSE 'unverified' END AS verdict
FROM compared
