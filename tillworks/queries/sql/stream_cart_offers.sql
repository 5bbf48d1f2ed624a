-- Each cart's segment and best add-on.
-- uses: cart_recommendations, rfm_segments
SELECT c.cart_id, segment, recommended AS offer, best_confidence AS offer_confidence, best_lift AS offer_lift
FROM open_carts c
LEFT JOIN rfm_segments s ON s.customer_id = try_cast(trunc(c.customer_id) AS BIGINT)::VARCHAR
LEFT JOIN cart_recommendations r ON r.cart_id = c.cart_id AND position = 1
