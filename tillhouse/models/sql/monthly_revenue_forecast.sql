WITH training AS {{models/complete_months}}
SELECT store_region, month_start, forecast_revenue FROM {{models/next_year}}
