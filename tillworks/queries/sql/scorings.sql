-- The segmentation, applied to several selections of the dated sales. The kind of a selection is
-- 'all', 'country', 'month' (up to its end), 'earlier' (90 days back) or 'revised'.
-- uses: dated_sales, merge_invoice_revisions, written_dates
WITH base AS (SELECT customer, invoice, invoice_date, amount FROM dated_sales),
selections AS (
    SELECT 'all' AS kind, '' AS part, * FROM base
    UNION ALL
    SELECT 'country', country, customer, invoice, invoice_date, amount
    FROM dated_sales WHERE country IS NOT NULL
    UNION ALL
    SELECT 'month', sale_month::VARCHAR, base.*
    FROM base JOIN (SELECT DISTINCT sale_month FROM dated_sales) ON invoice_date < sale_month + INTERVAL 1 MONTH
    UNION ALL
    SELECT 'earlier', '', * FROM base
    WHERE invoice_date <= (SELECT max(invoice_date) - INTERVAL 90 DAY FROM base)
    UNION ALL
    SELECT 'revised', '', trunc(customer_id)::BIGINT::VARCHAR, invoice, iso, (quantity * price)::DECIMAL(28, 8)
    FROM merge_invoice_revisions JOIN written_dates USING (invoicedate)
    WHERE isfinite(customer_id) AND coalesce(invoice, '') NOT LIKE 'C%'
        AND quantity > 0 AND price > 0 AND NOT isnan(price) AND iso IS NOT NULL
),
measures AS (
    SELECT kind, part, customer AS customer_id, max(invoice_date) AS last_purchase,
        date_sub('day', max(invoice_date), max(max(invoice_date)) OVER selection) AS recency_days,
        count(DISTINCT invoice) AS frequency,
        round(sum(amount), 4)::DOUBLE AS monetary,
        greatest(count(*) OVER selection - 1, 1) AS steps
    FROM selections
    GROUP BY kind, part, customer
    WINDOW selection AS (PARTITION BY kind, part)
),
ranks AS (
    SELECT *,
        row_number() OVER (PARTITION BY kind, part ORDER BY recency_days, customer_id) AS recency_rank,
        row_number() OVER (PARTITION BY kind, part ORDER BY frequency, customer_id) AS frequency_rank,
        row_number() OVER (PARTITION BY kind, part ORDER BY monetary, customer_id) AS monetary_rank
    FROM measures
)
SELECT *,
    6 - greatest(1, ceil(5 * (recency_rank - 1) / steps))::INTEGER AS r_score,
    greatest(1, ceil(5 * (frequency_rank - 1) / steps))::INTEGER AS f_score,
    greatest(1, ceil(5 * (monetary_rank - 1) / steps))::INTEGER AS m_score,
    CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions' WHEN r_score >= 4 THEN 'Loyal'
        WHEN f_score >= 4 THEN 'At Risk' ELSE 'Hibernating' END AS segment
FROM ranks
