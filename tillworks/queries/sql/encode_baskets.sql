-- The baskets as numbers from a sorted vocabulary.
-- uses: basket_lines
WITH vocabulary AS (
    SELECT item, (row_number() OVER (ORDER BY item) - 1)::INTEGER AS number, count(*) OVER ()::INTEGER AS size
    FROM basket_lines GROUP BY item
)
SELECT invoice, list_sort(list(DISTINCT number)) AS item_indexes, max(size) AS vocabulary_size
FROM basket_lines JOIN vocabulary USING (item) GROUP BY invoice
