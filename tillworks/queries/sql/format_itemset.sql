-- The frequent itemsets as text.
-- uses: frequent_itemsets
SELECT array_to_string(items, ', ') AS itemset, support FROM frequent_itemsets
