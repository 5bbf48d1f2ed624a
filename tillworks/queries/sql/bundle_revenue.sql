-- What each bundle earns where it is bought whole.
-- uses: frequent_itemsets, build_baskets, clean_lines
WITH bought AS MATERIALIZED (
    SELECT s.items, invoice FROM frequent_itemsets s JOIN build_baskets b ON list_has_all(b.items, s.items)
    WHERE len(s.items) > 1
)
SELECT items, count(DISTINCT invoice) AS baskets,
    sum(total_revenue) FILTER (list_contains(items, description)) AS bundle_revenue,
    sum(total_revenue) AS invoice_revenue, bundle_revenue / baskets AS revenue_per_basket
FROM bought JOIN clean_lines USING (invoice) GROUP BY items
