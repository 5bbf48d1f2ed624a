-- The ten best sellers of every segment.
-- uses: sales, rfm_segments
SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, stockcode NULLS LAST)::INTEGER AS position,
    stockcode, description, revenue, buyers,
    revenue / sum(revenue) OVER (PARTITION BY segment) AS revenue_share
FROM (
    SELECT segment, stockcode, max(description) AS description, round(sum(amount), 4)::DOUBLE AS revenue,
        count(DISTINCT customer) AS buyers
    FROM sales JOIN rfm_segments r ON r.customer_id = customer GROUP BY ALL
)
QUALIFY position <= 10
