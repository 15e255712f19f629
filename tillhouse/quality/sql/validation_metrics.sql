SELECT 'stg_count' AS metric, count(*) AS value FROM stg_sales
UNION ALL SELECT 'fact_count', count(*) FROM dw_sales
UNION ALL SELECT 'distinct_customers', count(DISTINCT customer_id) FROM stg_sales
UNION ALL SELECT 'distinct_products', count(DISTINCT product_id) FROM stg_sales
