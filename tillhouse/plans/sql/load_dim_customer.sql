SELECT * EXCLUDE (last_order_date, last_order_id) FROM {{plans/latest_customers}}
