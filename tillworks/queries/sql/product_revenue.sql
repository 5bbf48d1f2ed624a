-- The catalogue ranked by revenue.
-- uses: market_products
SELECT * EXCLUDE (country), sum(revenue) OVER (ORDER BY position) / sum(revenue) OVER () AS running_share
FROM market_products WHERE country IS NULL
