-- Each customer as the latest staged sale describes it.
SELECT customer_id, first_name, last_name, gender, dob, email, customer_address, customer_city,
       customer_state, customer_zip_code, customer_country, loyality_program_id,
       order_date AS last_order_date, order_id AS last_order_id
FROM (
    SELECT * REPLACE (if(trim(loyality_program_id, ' ') = '', NULL, loyality_program_id) AS loyality_program_id)
    FROM stg_sales
)
WHERE trim(customer_id, ' ') != ''
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY order_date DESC, order_id DESC, first_name DESC, last_name DESC, gender DESC, dob DESC, email DESC,
             customer_address DESC, customer_city DESC, customer_state DESC, customer_zip_code DESC,
             customer_country DESC, loyality_program_id DESC
) = 1
