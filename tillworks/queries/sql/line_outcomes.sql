-- Every raw line with the tests of cleaning that it fails, and the first of them.
SELECT
    *,
    NOT coalesce(isfinite(customer_id), false) AS no_customer,
    coalesce(invoice LIKE 'C%', false) AS cancelled,
    NOT coalesce(quantity > 0, false) AS bad_quantity,
    NOT coalesce(price > 0 AND NOT isnan(price), false) AS bad_price,
    CASE WHEN no_customer THEN 'no_customer' WHEN cancelled THEN 'cancelled'
        WHEN bad_quantity THEN 'bad_quantity' WHEN bad_price THEN 'bad_price' ELSE 'kept' END AS reason
FROM invoice_lines
