WITH daily AS (
    SELECT store_id, sale_date, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM {{reports/dated_sales}}
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
       sum(revenue) OVER (days RANGE INTERVAL 27 DAY PRECEDING) AS revenue_28d,
       sum(revenue) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date) AS revenue_ytd
FROM daily
WINDOW days AS (PARTITION BY store_id ORDER BY sale_date)
