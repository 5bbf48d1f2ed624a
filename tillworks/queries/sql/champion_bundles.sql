-- The champions who buy each bundle whole, and those who own part of it.
-- uses: frequent_itemsets, sales, rfm_segments
WITH bundles AS (SELECT items FROM frequent_itemsets WHERE len(items) > 1),
orders AS (
    SELECT customer, monetary, invoice, list(DISTINCT description) AS held
    FROM sales JOIN rfm_segments r ON r.customer_id = customer
    WHERE segment = 'Champions' AND description IS NOT NULL GROUP BY ALL
),
relations AS (
    SELECT items, customer, monetary, bool_or(invoice IS NOT NULL AND list_has_all(held, items)) AS bought
    FROM bundles JOIN orders ON list_has_any(held, items) GROUP BY items, customer, monetary
)
SELECT items, count(*) FILTER (bought) AS buyers, count(*) FILTER (NOT bought) AS prospects,
    coalesce(sum(monetary) FILTER (NOT bought), 0) AS prospect_monetary
FROM bundles LEFT JOIN relations USING (items) GROUP BY items
