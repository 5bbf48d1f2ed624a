-- The rules of the file that pass the default thresholds.
-- uses: read_rules
SELECT antecedent_items, consequent_items, support, confidence, lift
FROM read_rules WHERE lift >= 1 AND confidence > 0.5
