-- uses: responses_after_load as usable_responses, latest_details, gold_ml_price_features
SELECT features.*, response_id > (SELECT coalesce(max(id), 0) FROM bronze_raw_responses) AS is_fresh
FROM gold_ml_price_features AS features JOIN latest_details USING (product_id)
