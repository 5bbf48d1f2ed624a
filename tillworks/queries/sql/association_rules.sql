-- All candidate rules.
-- uses: all_baskets as population, mined_rules
SELECT antecedent_items, consequent_items, antecedent_support, consequent_support, support, confidence,
    lift, kept
FROM mined_rules
