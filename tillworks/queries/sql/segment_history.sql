-- Each customer's runs of months in one segment.
-- uses: scorings
WITH months AS (
    SELECT customer_id, part::DATE AS month, segment,
        row_number() OVER (PARTITION BY customer_id ORDER BY part)
            - row_number() OVER (PARTITION BY customer_id, segment ORDER BY part) AS run
    FROM scorings WHERE kind = 'month'
)
SELECT customer_id, min(month) AS valid_from,
    lead(min(month)) OVER (PARTITION BY customer_id ORDER BY min(month)) AS valid_to,
    segment, count(*) AS scoring_months
FROM months GROUP BY customer_id, segment, run
