-- The strong rules between stock codes.
-- uses: stockcode_baskets as population, mined_rules
SELECT antecedent_items, consequent_items, support, confidence, lift FROM mined_rules WHERE kept
