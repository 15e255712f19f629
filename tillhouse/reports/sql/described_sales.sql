-- The dated fact with the attributes that reports group by.
SELECT sales.*, store_region, product_name, category, brand, tier_level
FROM {{reports/dated_sales}} sales
LEFT JOIN dw_stores USING (store_id)
LEFT JOIN dw_products USING (product_id)
LEFT JOIN dw_programs USING (loyality_program_id)
