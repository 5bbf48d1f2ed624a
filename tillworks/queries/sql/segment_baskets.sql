-- A population to mine: each segment's baskets, and all baskets under an empty name.
-- uses: sales, rfm_segments, all_baskets
SELECT segment AS part, invoice, description AS item, 0.02 AS min_support, 10 AS min_baskets
FROM sales JOIN rfm_segments r ON r.customer_id = customer
UNION ALL SELECT * FROM all_baskets
