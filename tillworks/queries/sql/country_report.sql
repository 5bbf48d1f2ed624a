-- Key figures, segments and best sellers per country and overall.
-- uses: sales_kpis, market_sales, segment_mix, market_products
WITH mix AS (SELECT country, map(list(segment), list(customers)) AS size FROM segment_mix GROUP BY country),
sums AS (SELECT country, sum(amount)::DOUBLE AS revenue FROM market_sales GROUP BY country),
best AS (
    SELECT country, list(stockcode ORDER BY position) AS codes
    FROM market_products WHERE position <= 10 GROUP BY country
)
SELECT k.country, coalesce(revenue, 0) AS total_revenue, total_customers,
    coalesce(revenue / nullif(orders, 0), 0) AS avg_order_value,
    coalesce(size['Champions'], 0) AS champions, coalesce(size['Loyal'], 0) AS loyal,
    coalesce(size['At Risk'], 0) AS at_risk, coalesce(size['Hibernating'], 0) AS hibernating,
    coalesce(codes, []) AS top_stockcodes
FROM sales_kpis k
LEFT JOIN sums ON sums.country IS NOT DISTINCT FROM k.country
LEFT JOIN mix ON mix.country IS NOT DISTINCT FROM k.country
LEFT JOIN best ON best.country IS NOT DISTINCT FROM k.country
