-- What a delivery does to each customer that it mentions.
SELECT new.* EXCLUDE (last_order_date, last_order_id),
       concat_ws(
           ',',
           if(new.first_name IS DISTINCT FROM old.first_name, 'first_name', NULL),
           if(new.last_name IS DISTINCT FROM old.last_name, 'last_name', NULL),
           if(new.gender IS DISTINCT FROM old.gender, 'gender', NULL),
           if(new.dob IS DISTINCT FROM old.dob, 'dob', NULL),
           if(new.email IS DISTINCT FROM old.email, 'email', NULL),
           if(new.customer_address IS DISTINCT FROM old.customer_address, 'customer_address', NULL),
           if(new.customer_city IS DISTINCT FROM old.customer_city, 'customer_city', NULL),
           if(new.customer_state IS DISTINCT FROM old.customer_state, 'customer_state', NULL),
           if(new.customer_zip_code IS DISTINCT FROM old.customer_zip_code, 'customer_zip_code', NULL),
           if(new.customer_country IS DISTINCT FROM old.customer_country, 'customer_country', NULL),
           if(new.loyality_program_id IS DISTINCT FROM old.loyality_program_id, 'loyality_program_id', NULL)
       ) AS differing,
       CASE
           WHEN old.customer_id IS NULL THEN 'inserted'
           WHEN differing = '' THEN 'unchanged'
           WHEN last_sale IS NOT NULL AND (last_order_date IS NULL OR last_order_date < last_sale) THEN 'stale'
           ELSE 'updated'
       END AS action
FROM {{plans/latest_customers}} new
LEFT JOIN dw_customers old USING (customer_id)
LEFT JOIN (SELECT customer_id, max(sale_date) AS last_sale FROM {{reports/dated_sales}} GROUP BY ALL)
    USING (customer_id)
