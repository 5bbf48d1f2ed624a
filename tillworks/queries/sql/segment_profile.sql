-- Each segment's size, revenue and medians.
-- uses: rfm_segments
SELECT segment, count(*) AS customers, sum(monetary) AS revenue,
    sum(monetary) / sum(sum(monetary)) OVER () AS revenue_share,
    coalesce(sum(monetary) / nullif(sum(frequency), 0), 0) AS avg_order_value,
    median(recency_days) AS median_recency_days, median(frequency) AS median_frequency,
    median(monetary) AS median_monetary
FROM rfm_segments GROUP BY segment
