-- The frequent itemsets after each quarter.
-- uses: quarterly_baskets as population, mined_sets
SELECT part AS load_quarter, items, baskets, support FROM mined_sets
