-- The raw lines with a positive quantity and price.
SELECT * FROM invoice_lines WHERE quantity > 0 AND price > 0 AND NOT isnan(price)
