-- The clean lines that have a date.
-- uses: clean_lines
SELECT * FROM clean_lines WHERE invoice_date IS NOT NULL
