-- The sets of products on at least 2% of invoices.
-- uses: all_baskets as population, mined_sets
SELECT items, baskets, support,
    NOT EXISTS (FROM mined_sets b WHERE len(b.items) > len(a.items) AND list_has_all(b.items, a.items)) AS maximal
FROM mined_sets a
