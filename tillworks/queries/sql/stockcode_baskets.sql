-- A population to mine: baskets of stock codes, at a low support.
-- uses: clean_lines
SELECT '' AS part, invoice, stockcode AS item, 0.002 AS min_support, 20 AS min_baskets FROM clean_lines
