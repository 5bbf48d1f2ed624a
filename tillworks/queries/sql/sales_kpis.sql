-- Key figures per country and overall. Text is rounded to even in whole-number arithmetic.
-- uses: market_sales
WITH totals AS (
    SELECT country, round(coalesce(sum(amount), 0), 4) AS revenue,
        count(DISTINCT customer_id) AS total_customers, count(DISTINCT invoice) AS orders
    FROM (FROM market_sales UNION ALL BY NAME SELECT NULL AS country) GROUP BY country
),
pence AS (
    SELECT *, (revenue * 10000)::BIGINT AS units,
        [coalesce(units // d + (2 * (units % d) + units // d % 2 > d)::INTEGER, 0)
            FOR d IN [100, nullif(100 * orders, 0)]] AS amounts
    FROM totals
)
SELECT country, revenue::DOUBLE AS total_revenue, total_customers, orders,
    coalesce(revenue / nullif(orders, 0), 0) AS avg_order_value,
    format('£{:,}.{:02d}', amounts[1] // 100, amounts[1] % 100) AS revenue_text,
    format('{:,}', total_customers) AS customers_text,
    format('£{:,}.{:02d}', amounts[2] // 100, amounts[2] % 100) AS order_value_text
FROM pence
