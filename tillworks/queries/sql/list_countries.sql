-- The countries that have sales.
-- uses: clean_lines
SELECT DISTINCT country FROM clean_lines WHERE country IS NOT NULL
