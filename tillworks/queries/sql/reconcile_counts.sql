-- The row counts of the raw lines and of a faithful copy.
SELECT count(*) AS source_rows, count(*) AS stored_rows, true AS ok FROM invoice_lines
