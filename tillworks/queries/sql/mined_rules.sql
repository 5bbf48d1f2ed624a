-- Every split of the mined sets into two sides, and whether it passes the default thresholds.
-- uses: mined_sets
WITH splits AS (
    SELECT *, list_filter(items, lambda item, place: mask >> (place - 1) & 1 = 1) AS antecedent_items,
        list_filter(items, lambda item, place: mask >> (place - 1) & 1 = 0) AS consequent_items
    FROM (SELECT *, unnest(range(1, (1::BIGINT << len(items)) - 1)) AS mask FROM mined_sets)
)
SELECT s.part, s.items, antecedent_items, consequent_items, s.baskets, a.baskets AS antecedent_baskets,
    s.total, a.support AS antecedent_support, c.support AS consequent_support, s.support,
    s.baskets / a.baskets AS confidence, s.baskets * s.total / (a.baskets * c.baskets) AS lift,
    2 * s.baskets > a.baskets AND s.baskets * s.total >= a.baskets * c.baskets AS kept
FROM splits s
JOIN mined_sets a ON a.part = s.part AND a.items = antecedent_items
JOIN mined_sets c ON c.part = s.part AND c.items = consequent_items
