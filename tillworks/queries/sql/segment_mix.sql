-- Customers per segment in each country and overall.
-- uses: rfm_segments, sales
WITH members AS (
    SELECT DISTINCT country, customer AS customer_id FROM sales WHERE country IS NOT NULL
    UNION ALL SELECT NULL, customer_id FROM rfm_segments
)
SELECT country, segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM members JOIN rfm_segments USING (customer_id) GROUP BY country, segment
