-- Stock codes with several names.
-- uses: clean_lines
SELECT
    stockcode,
    count(*) AS descriptions,
    max(description) AS report_label,
    first(description ORDER BY lines DESC, description) AS usual_label,
    (sum(lines) - max(lines))::BIGINT AS other_lines,
    count(DISTINCT trim(description, ' ')) = 1 AS spacing_only
FROM (
    SELECT stockcode, description, count(*) AS lines FROM clean_lines
    WHERE stockcode IS NOT NULL AND description IS NOT NULL GROUP BY ALL
)
GROUP BY stockcode
HAVING count(*) > 1
