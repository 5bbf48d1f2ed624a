-- Clean lines by the whole days they took to arrive.
-- uses: clean_lines
SELECT date_sub('day', invoice_date, loaded_at) AS delay_days, count(*) AS lines FROM clean_lines GROUP BY ALL
