-- The ten best sellers of every country.
-- uses: market_products
SELECT country, position::INTEGER AS position, stockcode, description, revenue
FROM market_products WHERE country IS NOT NULL AND position <= 10
