-- What a delivery does to each product that it mentions.
SELECT new.* EXCLUDE (last_order_date, last_order_id),
       concat_ws(
           ',',
           if(new.product_name IS DISTINCT FROM old.product_name, 'product_name', NULL),
           if(new.category IS DISTINCT FROM old.category, 'category', NULL),
           if(new.brand IS DISTINCT FROM old.brand, 'brand', NULL),
           if(new.unit_price IS DISTINCT FROM old.unit_price, 'unit_price', NULL)
       ) AS differing,
       CASE
           WHEN old.product_id IS NULL THEN 'inserted'
           WHEN differing = '' THEN 'unchanged'
           WHEN last_sale IS NOT NULL AND (last_order_date IS NULL OR last_order_date < last_sale) THEN 'stale'
           ELSE 'updated'
       END AS action
FROM {{plans/latest_products}} new
LEFT JOIN dw_products old USING (product_id)
LEFT JOIN (SELECT product_id, max(sale_date) AS last_sale FROM {{reports/dated_sales}} GROUP BY ALL)
    USING (product_id)
