-- A population to mine: all baskets of descriptions.
-- uses: basket_lines
SELECT '' AS part, *, 0.02 AS min_support, 1 AS min_baskets FROM basket_lines
