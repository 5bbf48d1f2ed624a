-- The clean lines with the customer as text and the revenue as an exact amount.
-- uses: clean_lines
SELECT *, trunc(customer_id)::BIGINT::VARCHAR AS customer, total_revenue::DECIMAL(28, 8) AS amount
FROM clean_lines
