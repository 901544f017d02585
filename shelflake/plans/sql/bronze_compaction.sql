-- uses: paged_responses
WITH compared AS (
    SELECT *, coalesce(requested_offset, 0) AS page_offset,
           body::VARCHAR IS DISTINCT FROM lag(body::VARCHAR) OVER (
               PARTITION BY product_id, endpoint, page_offset ORDER BY scraped_at, response_id) AS differs
    FROM paged_responses
), numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (
                  PARTITION BY product_id, endpoint, page_offset ORDER BY scraped_at, response_id) AS run_no
    FROM compared
)
SELECT first(response_id ORDER BY scraped_at, response_id) AS response_id, product_id AS commodity_id, endpoint,
       page_offset, count(*) AS response_count, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM numbered
GROUP BY product_id, endpoint, page_offset, run_no
