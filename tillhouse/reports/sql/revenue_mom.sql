WITH span AS (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM {{reports/dated_sales}}),
months AS (
    SELECT month_start, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM {{reports/dated_sales}}
    GROUP BY month_start
)
SELECT year(m.month_start)::INT AS year, month(m.month_start)::INT AS month, m.revenue,
       (m.revenue - month_ago.revenue)::DOUBLE / nullif(month_ago.revenue, 0) AS mom_growth,
       (m.revenue - year_ago.revenue)::DOUBLE / nullif(year_ago.revenue, 0) AS yoy_growth,
       m.month_start < (SELECT first_day FROM span) OR last_day(m.month_start) > (SELECT last_day FROM span)
           AS is_partial
FROM months m
LEFT JOIN months month_ago ON month_ago.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months year_ago ON year_ago.month_start + INTERVAL 1 YEAR = m.month_start
