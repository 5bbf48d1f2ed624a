-- The raw lines.
SELECT * FROM invoice_lines
