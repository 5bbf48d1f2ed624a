-- The earlier year's rules, measured on the latest year.
-- uses: early_baskets as population, mined_rules
WITH later AS (
    SELECT antecedent_items, consequent_items, support, confidence, lift, count(held) AS n,
        count(*) FILTER (list_has_all(held, antecedent_items)) AS a,
        count(*) FILTER (list_has_all(held, consequent_items)) AS c,
        count(*) FILTER (list_has_all(held, items)) AS whole
    FROM mined_rules LEFT JOIN dated_baskets ON NOT is_early WHERE kept GROUP BY ALL
)
SELECT * EXCLUDE (n, a, c, whole), whole / nullif(n, 0) AS later_support,
    whole / nullif(a, 0) AS later_confidence, whole * n / nullif(a * c, 0) AS later_lift,
    50 * whole >= n AND 2 * whole > a AND whole * n >= a * c AS still_holds
FROM later
