-- Each segment's strong rules.
-- uses: segment_baskets as population, mined_rules
SELECT s.part AS segment, antecedent_items, consequent_items, s.support, s.confidence, s.lift,
    coalesce(o.kept, false) AS also_overall
FROM mined_rules s LEFT JOIN (FROM mined_rules WHERE part = '') o USING (antecedent_items, consequent_items)
WHERE s.kept AND s.part <> ''
