-- Active customers by month of first purchase and months since.
-- uses: dated_sales
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer, min(sale_month) AS cohort_month FROM dated_sales GROUP BY customer)
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer) AS active_customers, count(DISTINCT customer) / cohort_size AS retention,
    sum(total_revenue) AS revenue
FROM dated_sales JOIN cohorts USING (customer) GROUP BY cohort_month, sale_month, cohort_size
