-- Every customer's measures, scores and segment.
-- uses: scorings
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment
FROM scorings WHERE kind = 'all'
