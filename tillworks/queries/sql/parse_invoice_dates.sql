-- Each date text with its form, its time and its age.
-- uses: written_dates
WITH texts AS (
    SELECT
        invoicedate,
        CASE WHEN iso IS NOT NULL THEN 'iso' WHEN slashed IS NOT NULL THEN 'slashed'
            WHEN dotted IS NOT NULL THEN 'dotted' ELSE 'unreadable' END AS form,
        coalesce(iso, slashed, dotted) AS invoice_date,
        count(*) AS lines
    FROM invoice_lines JOIN written_dates USING (invoicedate)
    GROUP BY ALL
)
SELECT invoicedate, form, invoice_date,
    date_sub('day', invoice_date, max(invoice_date) OVER ()) AS age_days, lines
FROM texts
