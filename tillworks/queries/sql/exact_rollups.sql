-- Exact revenue, customers and orders for every roll-up of month and country.
-- uses: dated_sales
SELECT sale_month, country, coalesce(sum(total_revenue), 0) AS total_revenue,
    count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS orders
FROM dated_sales WHERE country IS NOT NULL GROUP BY CUBE (sale_month, country)
