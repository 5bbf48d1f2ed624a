-- A population to mine: all baskets, at the lowest support of the sweep.
-- uses: all_baskets
SELECT * REPLACE (0.01 AS min_support) FROM all_baskets
