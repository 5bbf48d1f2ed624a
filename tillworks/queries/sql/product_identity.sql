-- Stock codes connected by shared names, found by following every chain.
-- uses: clean_lines
WITH RECURSIVE names AS (SELECT DISTINCT stockcode, nullif(trim(description, ' '), '') AS name FROM clean_lines),
codes AS (SELECT stockcode, sum(total_revenue) AS revenue FROM clean_lines WHERE stockcode IS NOT NULL GROUP BY ALL),
links AS (SELECT DISTINCT a.stockcode AS one, b.stockcode AS other FROM names a JOIN names b USING (name)),
reach AS (
    SELECT stockcode, stockcode AS reached FROM codes
    UNION SELECT stockcode, other FROM reach JOIN links ON one = reached
)
SELECT reach.stockcode, min(reached) AS product_code, count(*) AS codes, sum(revenue) AS product_revenue
FROM reach JOIN codes ON codes.stockcode = reached GROUP BY reach.stockcode
