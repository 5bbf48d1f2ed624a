-- The ten best sellers of Brevonia.
-- uses: stream_top_products
SELECT * EXCLUDE (country) FROM stream_top_products WHERE country = 'Brevonia'
