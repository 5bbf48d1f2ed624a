-- The frequent itemsets of each part of whichever population the using statement names. Sets grow
-- one item at a time, each with the list of the baskets that hold it.
WITH RECURSIVE members AS (
    SELECT DISTINCT * FROM population WHERE part IS NOT NULL AND invoice IS NOT NULL AND item IS NOT NULL
),
totals AS (
    SELECT part, count(DISTINCT invoice) AS total,
        greatest(ceil(count(DISTINCT invoice) * max(min_support)), max(min_baskets)) AS needed
    FROM members GROUP BY part
),
sets AS (
    SELECT part, total, needed, [item] AS items, list(invoice) AS invoices
    FROM members JOIN totals USING (part) GROUP BY part, total, needed, item HAVING count(*) >= needed
    UNION ALL
    SELECT part, total, needed, list_append(items, item), list(invoice)
    FROM (SELECT * EXCLUDE (invoices), unnest(invoices) AS invoice FROM sets) JOIN members USING (part, invoice)
    WHERE item > items[-1] GROUP BY part, total, needed, items, item HAVING count(*) >= needed
)
SELECT part, items, len(invoices) AS baskets, total, len(invoices) / total AS support FROM sets
