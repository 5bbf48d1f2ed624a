-- What cleaning drops for each reason, and what it keeps.
-- uses: line_outcomes
SELECT
    outcome,
    count(reason) AS lines,
    count(DISTINCT invoice) AS invoices,
    round(coalesce(sum(try_cast(quantity * price AS DECIMAL(28, 8))), 0), 4)::DOUBLE AS amount,
    (SELECT count(*) FROM line_outcomes t WHERE CASE outcome
        WHEN 'no_customer' THEN t.no_customer WHEN 'cancelled' THEN t.cancelled
        WHEN 'bad_quantity' THEN t.bad_quantity WHEN 'bad_price' THEN t.bad_price END) AS failing_lines
FROM unnest(['no_customer', 'cancelled', 'bad_quantity', 'bad_price', 'kept']) AS outcomes(outcome)
LEFT JOIN line_outcomes ON reason = outcome
GROUP BY outcome
