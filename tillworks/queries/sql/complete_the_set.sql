-- Customers who lack just one item of a maximal set.
-- uses: frequent_itemsets, mined_rules, owned_products
SELECT customer_id, items, consequent_items[1] AS missing_item, confidence, lift
FROM mined_rules JOIN frequent_itemsets USING (items)
JOIN owned_products ON list_has_all(owned, antecedent_items) AND NOT list_has_any(owned, consequent_items)
WHERE maximal AND len(items) >= 3 AND len(consequent_items) = 1 AND lift >= 1
