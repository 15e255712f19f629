WITH versions (dimension, key_value, lines) AS (
    SELECT 'loyalty', loyality_program_id, count(*) FROM stg_sales
    GROUP BY loyality_program_id, program_name, tier_level, points_multiplier, annual_fee
    UNION ALL
    SELECT 'customer', customer_id, count(*) FROM stg_sales
    GROUP BY customer_id, first_name, last_name, gender, dob, email, customer_address, customer_city,
             customer_state, customer_zip_code, customer_country, loyality_program_id
    UNION ALL
    SELECT 'product', product_id, count(*) FROM stg_sales
    GROUP BY product_id, product_name, category, brand, unit_price
    UNION ALL
    SELECT 'store', store_id, count(*) FROM stg_sales
    GROUP BY store_id, store_name, store_type, store_opening_date, store_address, store_city, store_state,
             store_zip_code, store_country, store_region, store_manager_name
)
SELECT dimension, key_value, count(*) AS version_count, sum(lines)::BIGINT AS line_count
FROM versions
GROUP BY dimension, key_value
HAVING key_value IS NULL OR version_count > 1
