-- What is bought together with each product, by the mined rules.
-- uses: basket_rules
SELECT product,
    row_number() OVER (PARTITION BY product ORDER BY max(lift) DESC, max(confidence) DESC, recommended)::INTEGER
        AS position,
    recommended, max(support) AS best_support, max(confidence) AS best_confidence, max(lift) AS best_lift
FROM basket_rules, unnest(antecedent_items) AS a(product), unnest(consequent_items) AS c(recommended)
GROUP BY product, recommended
QUALIFY position <= 10
