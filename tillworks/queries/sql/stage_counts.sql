-- The lines left after each step of cleaning.
-- uses: line_outcomes, clean_lines
SELECT 'raw_lines' AS stage, count(*) AS row_count FROM invoice_lines
UNION ALL SELECT 'identified_lines', count(*) FROM line_outcomes WHERE NOT no_customer
UNION ALL SELECT 'uncancelled_lines', count(*) FROM line_outcomes WHERE NOT no_customer AND NOT cancelled
UNION ALL SELECT 'clean_lines', count(*) FROM clean_lines
UNION ALL SELECT 'dated_lines', count(invoice_date) FROM clean_lines
