WITH sales AS {{reports/dated_sales}},
days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM sales
)
SELECT isodow(sale_date) >= 6 AS is_weekend, count(DISTINCT sale_date)::INT AS calendar_days,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue, count(DISTINCT order_id) AS order_count,
       revenue::DOUBLE / nullif(order_count, 0) AS aov, revenue::DOUBLE / calendar_days AS revenue_per_day
FROM days LEFT JOIN sales USING (sale_date)
GROUP BY is_weekend
