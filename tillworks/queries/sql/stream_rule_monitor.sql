-- How often each rule fired and was confirmed in each month.
-- uses: basket_rules, dated_baskets
SELECT *, confirmed / fired AS confidence, 2 * confirmed <= fired AS weak
FROM (
    SELECT sale_month, antecedent_items, consequent_items, count(*) AS fired,
        count(*) FILTER (list_has_all(held, consequent_items)) AS confirmed
    FROM basket_rules JOIN dated_baskets ON list_has_all(held, antecedent_items) GROUP BY ALL
)
