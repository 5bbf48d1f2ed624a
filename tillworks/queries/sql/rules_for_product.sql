-- The rules behind the recommendations for one product.
-- uses: read_rules
SELECT antecedent_items, unnest(consequent_items) AS recommended, support, confidence, lift
FROM read_rules WHERE list_contains(antecedent_items, 'GREMORTHE SLATE SOUP BOWL')
