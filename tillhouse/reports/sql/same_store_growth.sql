WITH span AS (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM {{reports/dated_sales}}),
monthly AS (
    SELECT store_id, month_start, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS amount
    FROM {{reports/dated_sales}}
    WHERE month_start >= (SELECT first_day FROM span) AND last_day(month_start) <= (SELECT last_day FROM span)
    GROUP BY ALL
)
SELECT year(later.month_start)::INT AS year, count(DISTINCT later.store_id) AS store_count, count(*) AS store_months,
       sum(later.amount) AS revenue, sum(earlier.amount) AS previous_revenue,
       (revenue - previous_revenue)::DOUBLE / nullif(previous_revenue, 0) AS growth
FROM monthly later
JOIN monthly earlier ON earlier.store_id = later.store_id AND earlier.month_start + INTERVAL 1 YEAR = later.month_start
JOIN dw_stores ON dw_stores.store_id = later.store_id AND store_opening_date <= earlier.month_start
GROUP BY 1
