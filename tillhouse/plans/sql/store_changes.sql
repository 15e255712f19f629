-- What a delivery does to each store that it mentions.
SELECT new.* EXCLUDE (last_order_date, last_order_id),
       concat_ws(
           ',',
           if(new.store_name IS DISTINCT FROM old.store_name, 'store_name', NULL),
           if(new.store_type IS DISTINCT FROM old.store_type, 'store_type', NULL),
           if(new.store_opening_date IS DISTINCT FROM old.store_opening_date, 'store_opening_date', NULL),
           if(new.store_address IS DISTINCT FROM old.store_address, 'store_address', NULL),
           if(new.store_city IS DISTINCT FROM old.store_city, 'store_city', NULL),
           if(new.store_state IS DISTINCT FROM old.store_state, 'store_state', NULL),
           if(new.store_zip_code IS DISTINCT FROM old.store_zip_code, 'store_zip_code', NULL),
           if(new.store_country IS DISTINCT FROM old.store_country, 'store_country', NULL),
           if(new.store_region IS DISTINCT FROM old.store_region, 'store_region', NULL),
           if(new.store_manager_name IS DISTINCT FROM old.store_manager_name, 'store_manager_name', NULL)
       ) AS differing,
       CASE
           WHEN old.store_id IS NULL THEN 'inserted'
           WHEN differing = '' THEN 'unchanged'
           WHEN last_sale IS NOT NULL AND (last_order_date IS NULL OR last_order_date < last_sale) THEN 'stale'
           ELSE 'updated'
       END AS action
FROM {{plans/latest_stores}} new
LEFT JOIN dw_stores old USING (store_id)
LEFT JOIN (SELECT store_id, max(sale_date) AS last_sale FROM {{reports/dated_sales}} GROUP BY ALL)
    USING (store_id)
