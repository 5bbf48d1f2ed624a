-- Sale lines that occur more than once.
-- uses: clean_lines
SELECT invoice, stockcode, description, quantity, invoice_date, price, customer_id, country,
    count(*) AS copies, count(DISTINCT loaded_at) AS loads,
    max(total_revenue) * (count(*) - 1) AS surplus_revenue
FROM clean_lines
GROUP BY ALL
HAVING count(*) > 1
