-- The raw lines of known customers.
SELECT * FROM invoice_lines WHERE isfinite(customer_id)
