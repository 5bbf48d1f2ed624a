-- Products bought on three or more days, for which one to three usual gaps have passed since.
-- uses: dated_sales
SELECT
    customer AS customer_id,
    stockcode,
    count(DISTINCT invoice_date::DATE) AS purchase_days,
    max(invoice_date)::DATE AS last_day,
    (last_day - min(invoice_date)::DATE) / (purchase_days - 1) AS usual_gap_days,
    (any_value(today) - last_day)::INTEGER AS silent_days
FROM (SELECT *, (max(invoice_date) OVER ())::DATE AS today FROM dated_sales)
WHERE stockcode IS NOT NULL
GROUP BY customer, stockcode
HAVING purchase_days >= 3
    AND silent_days * (purchase_days - 1) > last_day - min(invoice_date)::DATE
    AND silent_days * (purchase_days - 1) <= 3 * (last_day - min(invoice_date)::DATE)
