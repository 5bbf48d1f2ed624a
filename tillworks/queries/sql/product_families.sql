-- Products connected by strong links, found by following every chain.
-- uses: item_pairs
WITH RECURSIVE links AS (FROM item_pairs WHERE 10 * together >= product_baskets + partner_baskets - together),
reach AS (
    SELECT product, product AS reached FROM links
    UNION SELECT reach.product, partner FROM reach JOIN links ON links.product = reached
)
SELECT * FROM (SELECT product, min(reached) AS family, count(*) AS family_size FROM reach GROUP BY product)
JOIN (SELECT product, count(*) AS links FROM links GROUP BY product) USING (product)
