-- The sales that have a date, with their month.
-- uses: sales
SELECT *, date_trunc('month', invoice_date)::DATE AS sale_month FROM sales WHERE invoice_date IS NOT NULL
