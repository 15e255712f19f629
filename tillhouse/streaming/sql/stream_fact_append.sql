SELECT source_file,
       CASE
           WHEN (order_date IS NOT NULL AND trim(store_id, ' ') != '' AND trim(customer_id, ' ') != ''
                 AND trim(product_id, ' ') != '') IS NOT TRUE THEN 'dropped'
           WHEN store_id NOT IN (SELECT store_id FROM dw_stores)
             OR customer_id NOT IN (SELECT customer_id FROM dw_customers)
             OR product_id NOT IN (SELECT product_id FROM dw_products)
             OR (trim(loyality_program_id, ' ') != ''
                 AND loyality_program_id NOT IN (SELECT loyality_program_id FROM dw_programs)) THEN 'parked'
           ELSE 'loaded'
       END AS outcome,
       count(*) AS line_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM stg_sales
GROUP BY ALL
