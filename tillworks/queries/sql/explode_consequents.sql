-- One row per rule and recommended product.
-- uses: read_rules
SELECT unnest(consequent_items) AS recommended, support, confidence, lift FROM read_rules
