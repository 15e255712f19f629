WITH actual AS {{models/complete_months}},
training AS (SELECT * FROM actual QUALIFY x <= max(x) OVER () - 12)
SELECT actual.store_region, sum(y) AS actual_revenue, sum(forecast_revenue) AS forecast_revenue,
       sum(abs(forecast.forecast_revenue - y)) / nullif(sum(abs(y)), 0) AS forecast_error,
       sum(abs(year_before - y))::DOUBLE / nullif(sum(abs(y)), 0) AS naive_error
FROM {{models/next_year}} forecast
JOIN actual
    ON actual.month_start = forecast.month_start AND actual.store_region IS NOT DISTINCT FROM forecast.store_region
GROUP BY actual.store_region
