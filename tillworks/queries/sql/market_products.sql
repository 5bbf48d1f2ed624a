-- Every product's revenue and position in each country and overall.
-- uses: market_sales
SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stockcode NULLS LAST) AS position
FROM (
    SELECT country, stockcode, max(description) AS description, round(sum(amount), 4)::DOUBLE AS revenue
    FROM market_sales GROUP BY ALL
)
