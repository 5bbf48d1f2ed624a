-- Every raw line with its amount.
SELECT *, quantity * price AS total_revenue FROM invoice_lines
