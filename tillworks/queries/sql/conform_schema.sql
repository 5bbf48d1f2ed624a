-- The raw lines under the names that cleaning uses.
SELECT * RENAME (invoicedate AS invoice_date) FROM invoice_lines
