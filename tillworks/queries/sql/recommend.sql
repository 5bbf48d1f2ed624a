-- What is bought together with one product, and how many rules match it.
-- uses: recommend_products, rule_products
SELECT recommend_products.*, antecedent_rules AS matched_rules
FROM recommend_products JOIN rule_products USING (product)
WHERE product = 'GREMORTHE SLATE SOUP BOWL'
