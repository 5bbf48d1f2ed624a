-- The segments, which a trip through CSV leaves as they are.
-- uses: rfm_segments
SELECT * FROM rfm_segments
