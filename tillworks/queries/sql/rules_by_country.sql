-- Each country's strong rules.
-- uses: country_baskets as population, mined_rules
SELECT part AS country, antecedent_items, consequent_items, baskets, support, confidence, lift
FROM mined_rules WHERE kept
