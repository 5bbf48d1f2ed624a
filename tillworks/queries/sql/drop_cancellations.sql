-- The raw lines that are not cancellations.
SELECT * FROM invoice_lines WHERE coalesce(invoice, '') NOT LIKE 'C%'
