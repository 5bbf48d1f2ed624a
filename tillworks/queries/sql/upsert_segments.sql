-- What the invoice revisions change for each customer.
-- uses: scorings, rfm_segments
SELECT
    customer_id,
    CASE WHEN b.segment IS NULL THEN 'inserted' WHEN a.segment IS NULL THEN 'deleted'
        WHEN (a.recency_days, a.frequency, a.monetary, a.r_score, a.f_score, a.m_score)
            = (b.recency_days, b.frequency, b.monetary, b.r_score, b.f_score, b.m_score) THEN 'unchanged'
        ELSE 'updated' END AS change,
    b.segment AS old_segment,
    a.recency_days, a.frequency, a.monetary, a.r_score, a.f_score, a.m_score, a.segment
FROM rfm_segments b FULL JOIN (FROM scorings WHERE kind = 'revised') a USING (customer_id)
