-- The strong rules that beat every simpler one by five points of confidence.
-- uses: all_baskets as population, mined_rules
SELECT r.antecedent_items, r.consequent_items, r.support, r.confidence, r.lift,
    max(s.confidence) AS simpler_confidence
FROM mined_rules r
LEFT JOIN mined_rules s ON s.kept AND s.consequent_items = r.consequent_items
    AND len(s.antecedent_items) < len(r.antecedent_items) AND list_has_all(r.antecedent_items, s.antecedent_items)
WHERE r.kept
GROUP BY ALL
HAVING coalesce(bool_and(20 * (r.baskets * s.antecedent_baskets - s.baskets * r.antecedent_baskets)
    >= r.antecedent_baskets * s.antecedent_baskets), true)
