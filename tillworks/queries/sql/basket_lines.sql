-- The invoice and item of the clean lines that have both.
-- uses: clean_lines
SELECT invoice, description AS item FROM clean_lines WHERE invoice IS NOT NULL AND description IS NOT NULL
