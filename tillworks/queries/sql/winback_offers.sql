-- Hibernating customers with a favourite and an offer.
-- uses: rfm_segments, sales, customer_cross_sell
WITH favourites AS (
    SELECT customer AS customer_id, first(description ORDER BY spend DESC, description) AS favourite
    FROM (SELECT customer, description, round(sum(amount), 4) AS spend FROM sales GROUP BY ALL)
    WHERE description IS NOT NULL GROUP BY customer
)
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority, recency_days,
    monetary, favourite, recommended AS offer, best_lift AS offer_lift
FROM rfm_segments
LEFT JOIN favourites USING (customer_id)
LEFT JOIN (FROM customer_cross_sell WHERE position = 1) USING (customer_id)
WHERE segment = 'Hibernating'
