WITH records AS (
    SELECT file_name, [list_position(names, name) FOR name IN required] AS places, unnest(records[2:]) AS fields
    FROM {{sources/headers}}
    WHERE list_has_all(names, required)
), aligned AS (
    SELECT file_name, [coalesce(fields[place], '') FOR place IN places] AS v FROM records
)
SELECT v[1] AS order_date, v[2] AS order_id, v[3] AS store_id, v[4] AS customer_id, v[5] AS product_id,
       v[6] AS quantity, v[7] AS order_amount, v[8] AS discount_amount, v[9] AS shipping_cost,
       v[10] AS total_amount, v[11] AS store_name, v[12] AS store_type, v[13] AS store_opening_date,
       v[14] AS store_address, v[15] AS store_city, v[16] AS store_state, v[17] AS store_zip_code,
       v[18] AS store_country, v[19] AS store_region, v[20] AS store_manager_name,
       v[21] AS first_name, v[22] AS last_name, v[23] AS gender, v[24] AS dob, v[25] AS email,
       v[26] AS customer_address, v[27] AS customer_city, v[28] AS customer_state,
       v[29] AS customer_zip_code, v[30] AS customer_country, v[31] AS loyality_program_id,
       v[32] AS product_name, v[33] AS category, v[34] AS brand, v[35] AS unit_price,
       v[36] AS program_name, v[37] AS tier_level, v[38] AS points_multiplier, v[39] AS annual_fee,
       file_name AS source_file
FROM aligned
