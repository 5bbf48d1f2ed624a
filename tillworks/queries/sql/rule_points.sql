-- Every rule as a point on a chart.
-- uses: read_rules
SELECT concat(antecedents, ' -> ', consequents) AS label, support, confidence, lift,
    CASE WHEN lift > 0 THEN 3 * lift ELSE 0 END AS weight
FROM read_rules
