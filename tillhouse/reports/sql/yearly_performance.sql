WITH years AS {{reports/years}},
trend AS (
    SELECT regr_slope(revenue, year) AS slope, regr_intercept(revenue, year) AS intercept
    FROM years
    WHERE NOT is_partial
    HAVING count(*) >= 2
)
SELECT year, revenue, order_count, trading_days, dense_rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank,
       is_partial, (SELECT intercept + slope * year FROM trend) AS trend_revenue,
       (SELECT intercept + slope * (year + 1) FROM trend) AS next_year_projection
FROM years
