WITH days AS (
    SELECT customer_id, sale_date, loyality_program_id
    FROM {{reports/dated_sales}}
    QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY order_id DESC, sales_id DESC) = 1
), starts AS (
    SELECT *
    FROM days
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY sale_date)
    QUALIFY row_number() OVER by_day = 1 OR loyality_program_id IS DISTINCT FROM lag(loyality_program_id) OVER by_day
)
SELECT customer_id, row_number() OVER by_day::INT AS version, loyality_program_id, sale_date AS valid_from,
       lead(sale_date) OVER by_day AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW by_day AS (PARTITION BY customer_id ORDER BY sale_date)
