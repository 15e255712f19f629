SELECT sales_id, order_id, sale_date AS full_date, year, month(sale_date)::INT AS month,
       isodow(sale_date) >= 6 AS is_weekend, store_id, store_name, store_region, customer_id, gender, customer_city,
       product_id, product_name, category, brand, at_sale.tier_level AS tier_at_sale, today.tier_level AS tier_current,
       quantity, order_amount, discount_amount, shipping_cost, total_amount
FROM {{reports/dated_sales}} sales
LEFT JOIN dw_stores USING (store_id)
LEFT JOIN dw_products USING (product_id)
LEFT JOIN dw_customers USING (customer_id)
LEFT JOIN dw_programs at_sale ON at_sale.loyality_program_id = sales.loyality_program_id
LEFT JOIN dw_programs today ON today.loyality_program_id = dw_customers.loyality_program_id
