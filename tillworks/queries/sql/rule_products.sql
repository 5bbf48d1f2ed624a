-- Every product of the rule file, with its rules on either side.
-- uses: read_rules
SELECT product, count(*) FILTER (side = 1) AS antecedent_rules, count(*) FILTER (side = 2) AS consequent_rules
FROM (
    SELECT unnest(list_distinct(antecedent_items)) AS product, 1 AS side FROM read_rules
    UNION ALL SELECT unnest(list_distinct(consequent_items)), 2 FROM read_rules
)
GROUP BY product
