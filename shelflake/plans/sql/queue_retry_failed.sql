-- uses: usable_responses
SELECT url, commodity_id,
       commodity_id NOT IN (SELECT product_id FROM usable_responses WHERE endpoint = 'productDetail')
           AS lacks_detail,
       commodity_id NOT IN (SELECT product_id FROM usable_responses WHERE endpoint = 'reviewStats')
           AS lacks_stats,
       commodity_id NOT IN (SELECT product_id FROM usable_responses WHERE endpoint = 'reviews')
           AS lacks_reviews
FROM url_queue
WHERE processed AND commodity_id IS NOT NULL AND (lacks_detail OR lacks_stats OR lacks_reviews)
