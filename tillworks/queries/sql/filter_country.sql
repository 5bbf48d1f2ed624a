-- The clean lines of Brevonia.
-- uses: clean_lines
SELECT * FROM clean_lines WHERE country = 'Brevonia'
