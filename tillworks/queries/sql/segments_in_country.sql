-- The scored customers who bought in Brevonia.
-- uses: rfm_segments, customers_in_country
SELECT * FROM rfm_segments SEMI JOIN customers_in_country USING (customer_id)
