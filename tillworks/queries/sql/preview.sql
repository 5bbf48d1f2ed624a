-- The five raw lines that arrived last.
SELECT * FROM invoice_lines
ORDER BY loaded_at DESC, invoice NULLS FIRST, stockcode NULLS FIRST, description NULLS FIRST,
    quantity NULLS FIRST, invoicedate NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST,
    country NULLS FIRST
LIMIT 5
