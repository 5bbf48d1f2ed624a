-- The rules of the file, measured against the baskets.
-- uses: read_rules, basket_lines
WITH stated AS MATERIALIZED (
    SELECT list_sort(list_distinct(antecedent_items)) AS a, list_sort(list_distinct(consequent_items)) AS c,
        list_sort(list_distinct(antecedent_items || consequent_items)) AS whole,
        count(*) AS file_rows, max(confidence) AS stated_confidence
    FROM read_rules WHERE len(antecedent_items) > 0 AND len(consequent_items) > 0 GROUP BY ALL
),
pieces AS (
    SELECT DISTINCT invoice, regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS item
    FROM (SELECT invoice, unnest(split(item, ',')) AS piece FROM basket_lines)
),
wanted AS (SELECT items, unnest(items) AS item FROM (SELECT DISTINCT unnest([a, c, whole]) AS items FROM stated)),
held AS MATERIALIZED (
    SELECT items, count(*) AS n
    FROM (SELECT items FROM wanted JOIN pieces USING (item) GROUP BY items, invoice HAVING count(*) = len(items))
    GROUP BY items
),
counted AS (
    SELECT stated.*, coalesce(x.n, 0) AS n_a, coalesce(y.n, 0) AS n_c, coalesce(z.n, 0) AS n,
        (SELECT count(DISTINCT invoice) FROM basket_lines) AS total
    FROM stated LEFT JOIN held x ON x.items = a LEFT JOIN held y ON y.items = c LEFT JOIN held z ON z.items = whole
)
SELECT a AS antecedent_items, c AS consequent_items, file_rows, stated_confidence, n_a AS antecedent_baskets,
    n AS baskets, n / nullif(total, 0) AS support, n / nullif(n_a, 0) AS confidence,
    n * total / nullif(n_a * n_c, 0) AS lift, 50 * n >= total AND 2 * n > n_a AND n * total >= n_a * n_c AS holds
FROM counted
