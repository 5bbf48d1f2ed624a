-- Customers with the reversed quintile of their recency.
-- uses: rfm_segments
SELECT customer_id, recency_days, frequency, monetary, r_score FROM rfm_segments
