-- Each store as the latest staged sale describes it.
SELECT store_id, store_name, store_type, store_opening_date, store_address, store_city, store_state,
       store_zip_code, store_country, store_region, store_manager_name,
       order_date AS last_order_date, order_id AS last_order_id
FROM stg_sales
WHERE trim(store_id, ' ') != ''
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY order_date DESC, order_id DESC, store_name DESC, store_type DESC, store_opening_date DESC,
             store_address DESC, store_city DESC, store_state DESC, store_zip_code DESC,
             store_country DESC, store_region DESC, store_manager_name DESC
) = 1
