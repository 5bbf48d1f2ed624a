-- Each customer's spells of activity.
-- uses: dated_sales
WITH times AS (
    SELECT *, coalesce(invoice_date > lag(invoice_date) OVER (PARTITION BY customer ORDER BY invoice_date)
        + INTERVAL 90 DAY, true) AS opens
    FROM (SELECT DISTINCT customer, invoice_date FROM dated_sales)
),
spells AS (SELECT *, count_if(opens) OVER (PARTITION BY customer ORDER BY invoice_date) AS spell FROM times)
SELECT customer AS customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
    count(DISTINCT invoice) AS orders, sum(total_revenue) AS revenue,
    max(max(invoice_date)) OVER () > max(invoice_date) + INTERVAL 90 DAY AS lapsed
FROM dated_sales JOIN spells USING (customer, invoice_date) GROUP BY customer, spell
