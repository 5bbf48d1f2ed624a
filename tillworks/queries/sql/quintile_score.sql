-- Customers with the quintile of their spend.
-- uses: rfm_segments
SELECT customer_id, recency_days, frequency, monetary, m_score FROM rfm_segments
