-- The key figures of Brevonia, which are zeros if it has no sales.
-- uses: sales_kpis
SELECT * EXCLUDE (country) FROM sales_kpis WHERE country = 'Brevonia'
UNION ALL
SELECT 0, 0, 0, 0, '£0.00', '0', '£0.00' WHERE NOT EXISTS (FROM sales_kpis WHERE country = 'Brevonia')
