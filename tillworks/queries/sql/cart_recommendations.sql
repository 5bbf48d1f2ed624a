-- Products for each cart, from the rules whose antecedents it holds.
-- uses: basket_rules
SELECT cart_id,
    row_number() OVER (PARTITION BY cart_id ORDER BY max(lift) DESC, max(confidence) DESC, recommended)::INTEGER
        AS position,
    recommended, max(confidence) AS best_confidence, max(lift) AS best_lift
FROM open_carts
JOIN (SELECT *, unnest(consequent_items) AS recommended FROM basket_rules)
    ON list_has_all(products, antecedent_items) AND NOT list_contains(products, recommended)
GROUP BY cart_id, recommended
QUALIFY position <= 10
