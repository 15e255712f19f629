-- The staged rows that enter the fact. Which sales_id each of them gets is left open.
SELECT strftime(order_date, '%Y%m%d')::INT AS date_key, order_id, store_id, customer_id, product_id,
       if(trim(loyality_program_id, ' ') = '', NULL, loyality_program_id) AS loyality_program_id,
       quantity, order_amount, discount_amount, shipping_cost, total_amount, source_file
FROM stg_sales
WHERE order_date IS NOT NULL
  AND trim(store_id, ' ') != '' AND trim(customer_id, ' ') != '' AND trim(product_id, ' ') != ''
