-- The sale lines whose quantity or price is far from the median of their stock code.
-- uses: clean_lines
SELECT invoice, stockcode, invoice_date, customer_id, quantity, price, total_revenue,
    median(quantity) OVER code AS usual_quantity, median(price) OVER code AS usual_price,
    quantity > 100 * median(quantity) OVER code AS odd_quantity,
    amount > 10 * median(amount) OVER code OR 10 * amount < median(amount) OVER code AS odd_price
FROM (SELECT *, price::DECIMAL(24, 8) AS amount FROM clean_lines WHERE stockcode IS NOT NULL)
WINDOW code AS (PARTITION BY stockcode)
QUALIFY odd_quantity OR odd_price
