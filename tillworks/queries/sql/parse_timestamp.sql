-- Each raw line's date in any written form.
-- uses: written_dates
SELECT invoice, invoicedate, coalesce(iso, slashed, dotted) AS invoice_date
FROM invoice_lines LEFT JOIN written_dates USING (invoicedate)
