-- Each segment's share of the customers.
-- uses: segment_counts
SELECT *, customers / sum(customers) OVER () AS share FROM segment_counts
