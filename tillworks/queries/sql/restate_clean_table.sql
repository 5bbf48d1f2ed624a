-- Each month's clean lines and revenue before and after the revisions.
-- uses: clean_lines, merge_invoice_revisions, written_dates
WITH earlier AS (
    SELECT date_trunc('month', invoice_date)::DATE AS sale_month, count(*) AS lines,
        count(*) FILTER (invoice IN (SELECT invoice FROM invoice_revisions)) AS changed, sum(total_revenue) AS revenue
    FROM clean_lines GROUP BY 1
),
later AS (
    SELECT date_trunc('month', iso)::DATE AS sale_month, count(*) AS lines, count(revision) AS changed,
        sum(quantity * price) AS revenue
    FROM merge_invoice_revisions LEFT JOIN written_dates USING (invoicedate)
    WHERE isfinite(customer_id) AND coalesce(invoice, '') NOT LIKE 'C%'
        AND quantity > 0 AND price > 0 AND NOT isnan(price)
    GROUP BY 1
)
SELECT coalesce(e.sale_month, l.sale_month) AS sale_month,
    coalesce(e.lines, 0) AS lines_before, coalesce(e.changed, 0) AS lines_removed,
    coalesce(l.changed, 0) AS lines_added, coalesce(l.lines, 0) AS lines_after,
    round(coalesce(e.revenue, 0), 4) AS revenue_before, round(coalesce(l.revenue, 0), 4) AS revenue_after
FROM earlier e FULL JOIN later l ON e.sale_month IS NOT DISTINCT FROM l.sale_month
