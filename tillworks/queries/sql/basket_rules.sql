-- The strong rules.
-- uses: association_rules
SELECT antecedent_items, consequent_items, array_to_string(antecedent_items, ', ') AS antecedents,
    array_to_string(consequent_items, ', ') AS consequents, support, confidence, lift
FROM association_rules WHERE kept
