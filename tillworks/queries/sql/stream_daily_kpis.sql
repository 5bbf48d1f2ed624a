-- Key figures per day and country.
-- uses: dated_sales
SELECT *, coalesce(total_revenue / nullif(orders, 0), 0) AS avg_order_value
FROM (
    SELECT invoice_date::DATE AS sale_day, country, sum(total_revenue) AS total_revenue,
        count(DISTINCT customer_id) AS total_customers, count(DISTINCT invoice) AS orders
    FROM dated_sales GROUP BY ALL
)
