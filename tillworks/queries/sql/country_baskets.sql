-- A population to mine: each country's baskets.
-- uses: clean_lines
SELECT country AS part, invoice, description AS item, 0.02 AS min_support, 10 AS min_baskets FROM clean_lines
