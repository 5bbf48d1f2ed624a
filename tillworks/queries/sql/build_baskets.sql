-- The set of items of every invoice.
-- uses: basket_lines
SELECT invoice, list_sort(list(DISTINCT item)) AS items, count(DISTINCT item)::INTEGER AS item_count
FROM basket_lines GROUP BY invoice
