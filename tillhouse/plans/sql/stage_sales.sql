WITH records AS {{sources/union_extracts}}
SELECT typed_order_date AS order_date, order_id, store_id, customer_id, product_id,
       typed_quantity AS quantity, typed_order_amount AS order_amount,
       typed_discount_amount AS discount_amount, typed_shipping_cost AS shipping_cost,
       typed_total_amount AS total_amount, store_name, store_type,
       typed_store_opening_date AS store_opening_date, store_address, store_city, store_state,
       store_zip_code, store_country, store_region, store_manager_name, first_name, last_name,
       gender, typed_dob AS dob, email, customer_address, customer_city, customer_state,
       customer_zip_code, customer_country, loyality_program_id, product_name, category, brand,
       typed_unit_price AS unit_price, program_name, tier_level,
       typed_points_multiplier AS points_multiplier, typed_annual_fee AS annual_fee, source_file
FROM {{plans/typed_records}}
WHERE reasons = ''
