-- Each cancelled product with the latest sale of it to that customer.
-- uses: written_dates, dated_sales
WITH cancellations AS (
    SELECT invoice, trunc(customer_id)::BIGINT::VARCHAR AS customer_id, stockcode,
        min(iso) AS cancelled_at, -sum(quantity)::BIGINT AS cancelled_units
    FROM invoice_lines JOIN written_dates USING (invoicedate)
    WHERE invoice LIKE 'C%' AND isfinite(customer_id) AND stockcode IS NOT NULL AND quantity < 0
        AND iso IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, s.invoice AS sale_invoice, s.invoice_date AS sold_at,
    date_sub('day', s.invoice_date, cancelled_at) AS days_kept
FROM cancellations c
LEFT JOIN dated_sales s ON s.customer = c.customer_id AND s.stockcode = c.stockcode
    AND s.invoice IS NOT NULL AND s.invoice_date <= cancelled_at
QUALIFY row_number() OVER (
    PARTITION BY c.invoice, c.customer_id, c.stockcode ORDER BY s.invoice_date DESC, s.invoice DESC) = 1
