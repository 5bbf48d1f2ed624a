-- The valid sale lines.
-- uses: written_dates
SELECT invoice, stockcode, description, quantity, iso AS invoice_date, price, customer_id, country,
    loaded_at, quantity * price AS total_revenue
FROM invoice_lines LEFT JOIN written_dates USING (invoicedate)
WHERE isfinite(customer_id) AND coalesce(invoice, '') NOT LIKE 'C%'
    AND quantity > 0 AND price > 0 AND NOT isnan(price)
