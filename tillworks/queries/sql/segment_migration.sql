-- Customers by their segment 90 days ago and now.
-- uses: scorings, rfm_segments
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT coalesce(b.segment, 'New') AS from_segment, a.segment AS to_segment,
        count(*) AS customers, sum(a.monetary) AS monetary
    FROM rfm_segments a LEFT JOIN (FROM scorings WHERE kind = 'earlier') b USING (customer_id)
    GROUP BY ALL
)
