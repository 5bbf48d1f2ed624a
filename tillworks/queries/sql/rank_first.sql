-- Customers numbered by frequency.
-- uses: rfm_metrics
SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank FROM rfm_metrics
