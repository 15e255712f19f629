WITH sales AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM {{reports/dated_sales}}
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month, datediff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
