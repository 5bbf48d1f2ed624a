-- Items that share three or more baskets, in both directions.
-- uses: basket_lines
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM (SELECT DISTINCT * FROM basket_lines)
)
SELECT a.item AS product, b.item AS partner, a.baskets AS product_baskets, b.baskets AS partner_baskets,
    count(*) AS together
FROM members a JOIN members b ON a.invoice = b.invoice AND a.item <> b.item
GROUP BY ALL HAVING count(*) >= 3
