-- Every description that each customer has bought.
-- uses: sales
SELECT customer AS customer_id, list(DISTINCT description) AS owned
FROM sales WHERE description IS NOT NULL GROUP BY customer
