-- Each customer's segment, and the one they would have if only 5 were a high score.
-- uses: rfm_segments
SELECT customer_id, segment,
    CASE WHEN r_score = 5 AND f_score = 5 THEN 'Champions' WHEN r_score = 5 THEN 'Loyal'
        WHEN f_score = 5 THEN 'At Risk' ELSE 'Hibernating' END AS strict_segment
FROM rfm_segments
