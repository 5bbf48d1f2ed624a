-- Rules from a product in one order to a product in the customer's next.
-- uses: dated_sales
WITH steps AS (
    SELECT items, lead(items) OVER (PARTITION BY customer ORDER BY placed, invoice) AS next_items
    FROM (
        SELECT customer, invoice, min(invoice_date) AS placed, list(DISTINCT description) AS items
        FROM dated_sales WHERE invoice IS NOT NULL AND description IS NOT NULL GROUP BY ALL
    )
    QUALIFY next_items IS NOT NULL
),
firsts AS (SELECT product, count(*) AS a FROM (SELECT unnest(items) AS product FROM steps) GROUP BY ALL),
seconds AS (
    SELECT next_product, count(*) AS c FROM (SELECT unnest(next_items) AS next_product FROM steps) GROUP BY ALL
),
pairs AS (
    SELECT product, next_product, count(*) AS transitions, (SELECT count(*) FROM steps) AS n
    FROM (SELECT product, unnest(next_items) AS next_product FROM (SELECT *, unnest(items) AS product FROM steps))
    GROUP BY product, next_product
)
SELECT product, next_product, transitions, transitions / n AS support, transitions / a AS confidence,
    transitions * n / (a * c) AS lift
FROM pairs JOIN firsts USING (product) JOIN seconds USING (next_product)
WHERE transitions >= 10 AND 500 * transitions >= n AND transitions * n >= a * c
