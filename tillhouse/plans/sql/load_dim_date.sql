WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS full_date FROM stg_sales
)
SELECT * FROM {{plans/calendar_rows}}
