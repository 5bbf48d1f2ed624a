-- The segments with each customer's last purchase.
-- uses: scorings
SELECT customer_id, last_purchase, recency_days, frequency, monetary, r_score, f_score, m_score, segment
FROM scorings WHERE kind = 'all'
