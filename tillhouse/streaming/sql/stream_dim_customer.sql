SELECT * FROM {{plans/latest_customers}}
