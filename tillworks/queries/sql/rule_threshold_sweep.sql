-- What each pair of thresholds gives.
-- uses: sweep_baskets as population, mined_rules
SELECT support_percent, confidence_percent,
    (SELECT count(*) FROM mined_sets s WHERE 100 * s.baskets >= support_percent * s.total) AS itemsets,
    count(items) AS rules, coalesce(list_unique(flatten(list(antecedent_items))), 0)::BIGINT AS products
FROM unnest([1, 2, 3, 5]) AS supports(support_percent)
JOIN unnest([30, 50, 70]) AS confidences(confidence_percent) ON true
LEFT JOIN mined_rules ON 100 * baskets >= support_percent * total AND lift >= 1
    AND 100 * baskets > confidence_percent * antecedent_baskets
GROUP BY support_percent, confidence_percent
