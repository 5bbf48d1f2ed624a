-- The segments within each country.
-- uses: scorings
SELECT part AS country, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, segment
FROM scorings WHERE kind = 'country'
