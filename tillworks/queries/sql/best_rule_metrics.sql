-- The best figures for each recommended product.
-- uses: explode_consequents
SELECT recommended, max(support) AS best_support, max(confidence) AS best_confidence, max(lift) AS best_lift
FROM explode_consequents GROUP BY recommended
