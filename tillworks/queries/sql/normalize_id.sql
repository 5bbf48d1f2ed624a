-- Each account number and its text.
SELECT DISTINCT customer_id AS account, try_cast(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id
FROM invoice_lines
