-- The time of the latest sale.
-- uses: clean_lines
SELECT max(invoice_date) AS snapshot_date FROM clean_lines
