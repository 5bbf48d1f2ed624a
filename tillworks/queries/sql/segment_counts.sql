-- Customers per segment.
-- uses: rfm_segments
SELECT segment, count(*) AS customers FROM rfm_segments GROUP BY segment
