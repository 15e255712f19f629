-- The totals of each year with sales.
WITH span AS (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM {{reports/dated_sales}})
SELECT year, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT sale_date)::INT AS trading_days,
       make_date(year, 1, 1) < (SELECT first_day FROM span) OR make_date(year, 12, 31) > (SELECT last_day FROM span)
           AS is_partial
FROM {{reports/dated_sales}}
GROUP BY year
