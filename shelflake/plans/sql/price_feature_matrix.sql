-- The frame leaves out the rows of a product's own fold, and `known` those of the test fold.
-- uses: gold_ml_price_features
WITH products AS (
    SELECT *, ((product_id % 5 + 5) % 5)::INT AS fold_no, log10(price) AS log_price,
           if(fold_no = 0, NULL, log_price) AS known, lower(trim(warranty, ' ')) AS period
    FROM gold_ml_price_features
), memberships AS (
    SELECT product_id, fold_no, known, unnest(range(5)) AS feature,
           unnest([[], [breadcrumb_section], [breadcrumb_section, breadcrumb_category],
                   [producer_id::VARCHAR], [eshop]]) AS shared
    FROM products
), donor_means AS (
    SELECT product_id, list(mean ORDER BY feature) AS means
    FROM (SELECT *, avg(known) OVER (
                        PARTITION BY feature, shared ORDER BY fold_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS mean
          FROM memberships)
    GROUP BY product_id
)
SELECT product_id, fold_no, log_price,
       coalesce(means[2], means[1]) AS section_mean, coalesce(means[3], means[1]) AS category_mean,
       coalesce(means[4], means[1]) AS producer_mean, coalesce(means[5], means[1]) AS eshop_mean,
       coalesce(try_cast(regexp_extract(period, '^([0-9]{1,3}) months?$', 1) AS INT),
                try_cast(regexp_extract(period, '^([0-9]{1,3}) years?$', 1) AS INT) * 12) AS warranty_months,
       sales
FROM products JOIN donor_means USING (product_id)
