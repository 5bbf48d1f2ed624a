-- The valid sale lines, flagged if they arrived over a day late.
-- uses: clean_lines
SELECT *, loaded_at > invoice_date + INTERVAL 24 HOUR AS arrived_late FROM clean_lines
