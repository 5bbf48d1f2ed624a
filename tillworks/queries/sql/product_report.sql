-- Every product of the rule file, with its matched rules and its recommendations.
-- uses: rule_products, recommend_products
SELECT product, row_number() OVER (ORDER BY product) AS list_position, antecedent_rules AS matched_rules,
    coalesce(listed, []) AS recommendations
FROM rule_products LEFT JOIN (
    SELECT product, list(struct_pack(recommended, best_support, best_confidence, best_lift) ORDER BY position) AS listed
    FROM recommend_products GROUP BY product
) USING (product)
