-- Each stock code's sold and cancelled units, and its revenue before and after cancellations.
-- uses: line_outcomes
SELECT
    stockcode,
    coalesce(sum(quantity) FILTER (NOT cancelled), 0)::BIGINT AS sold_units,
    coalesce(sum(-quantity) FILTER (cancelled), 0)::BIGINT AS cancelled_units,
    round(coalesce(sum((quantity * price)::DECIMAL(28, 8)) FILTER (NOT cancelled), 0), 4)::DOUBLE
        AS revenue,
    round(sum((quantity * price)::DECIMAL(28, 8)), 4)::DOUBLE AS net_revenue,
    cancelled_units / nullif(sold_units, 0) AS return_rate
FROM line_outcomes
WHERE reason = 'kept' OR (reason = 'cancelled' AND quantity < 0 AND NOT bad_price)
GROUP BY stockcode
