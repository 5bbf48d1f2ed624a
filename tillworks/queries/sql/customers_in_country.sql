-- The customers who bought in Brevonia.
-- uses: sales
SELECT DISTINCT customer AS customer_id FROM sales WHERE country = 'Brevonia'
