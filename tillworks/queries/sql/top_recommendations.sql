-- The ten most strongly recommended products.
-- uses: best_rule_metrics
SELECT row_number() OVER (ORDER BY best_lift DESC, best_confidence DESC, recommended)::INTEGER AS position, *
FROM best_rule_metrics QUALIFY position <= 10
