-- Key figures per month and country, with earlier revenue.
-- uses: market_sales
WITH months AS (
    SELECT date_trunc('month', invoice_date)::DATE AS sale_month, country,
        sum(amount)::DOUBLE AS total_revenue, count(DISTINCT customer_id) AS total_customers,
        count(DISTINCT invoice) AS orders
    FROM market_sales WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(m.total_revenue / nullif(m.orders, 0), 0) AS avg_order_value,
    a.total_revenue AS previous_month_revenue, b.total_revenue AS previous_year_revenue
FROM months m
LEFT JOIN months a ON a.country IS NOT DISTINCT FROM m.country AND a.sale_month + INTERVAL 1 MONTH = m.sale_month
LEFT JOIN months b ON b.country IS NOT DISTINCT FROM m.country AND b.sale_month + INTERVAL 1 YEAR = m.sale_month
