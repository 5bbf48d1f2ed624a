-- The baskets of dated lines, with their earliest time and whether it lies a year back.
-- uses: dated_sales
SELECT invoice, list(DISTINCT description) AS held, min(sale_month) AS sale_month,
    min(invoice_date) <= (SELECT max(invoice_date) - INTERVAL 365 DAY FROM dated_sales) AS is_early
FROM dated_sales WHERE invoice IS NOT NULL AND description IS NOT NULL GROUP BY invoice
