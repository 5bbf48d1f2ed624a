-- The valid sale lines, with dates read in every written form.
-- uses: line_outcomes, written_dates
SELECT invoice, stockcode, description, quantity, coalesce(iso, slashed, dotted) AS invoice_date,
    price, customer_id, country, loaded_at, quantity * price AS total_revenue
FROM line_outcomes LEFT JOIN written_dates USING (invoicedate)
WHERE reason = 'kept'
