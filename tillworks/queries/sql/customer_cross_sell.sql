-- New products for each customer, from the rules that their purchases touch.
-- uses: basket_rules, owned_products
SELECT customer_id,
    row_number() OVER (
        PARTITION BY customer_id ORDER BY max(lift) DESC, max(confidence) DESC, recommended)::INTEGER AS position,
    recommended, max(confidence) AS best_confidence, max(lift) AS best_lift
FROM owned_products
JOIN (SELECT *, unnest(consequent_items) AS recommended FROM basket_rules)
    ON list_has_any(owned, antecedent_items) AND NOT list_contains(owned, recommended)
GROUP BY customer_id, recommended
QUALIFY position <= 10
