-- Revenue and orders per customer.
-- uses: sales_kpis
SELECT country, coalesce(total_revenue / nullif(total_customers, 0), 0) AS revenue_per_customer,
    coalesce(orders / nullif(total_customers, 0), 0) AS orders_per_customer
FROM sales_kpis
