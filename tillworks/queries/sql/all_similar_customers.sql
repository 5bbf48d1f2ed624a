-- Every pair of customers with ten or more codes and a Jaccard similarity of at least 0.6.
-- uses: sales
WITH codes AS (
    SELECT *, count(*) OVER (PARTITION BY customer) AS size
    FROM (SELECT DISTINCT customer, stockcode FROM sales WHERE stockcode IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.customer AS customer_a, b.customer AS customer_b, count(*) AS shared_codes,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM codes a JOIN codes b ON a.stockcode = b.stockcode AND a.customer < b.customer
GROUP BY a.customer, b.customer, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
