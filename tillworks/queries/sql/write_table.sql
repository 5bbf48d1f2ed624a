-- The dropped lines with their reason.
-- uses: line_outcomes
SELECT * EXCLUDE (no_customer, cancelled, bad_quantity, bad_price) FROM line_outcomes WHERE reason <> 'kept'
