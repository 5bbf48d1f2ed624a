-- A population to mine: the baskets of the earlier year.
-- uses: dated_baskets
SELECT '' AS part, invoice, unnest(held) AS item, 0.02 AS min_support, 10 AS min_baskets
FROM dated_baskets WHERE is_early
