-- Every clean line with its age.
-- uses: clean_lines
SELECT *, date_sub('day', invoice_date, max(invoice_date) OVER ()) AS recency_days FROM clean_lines
