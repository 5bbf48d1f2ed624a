-- The segments in export order.
-- uses: rfm_segments
SELECT * FROM rfm_segments ORDER BY segment, r_score DESC, f_score DESC, m_score DESC, customer_id
