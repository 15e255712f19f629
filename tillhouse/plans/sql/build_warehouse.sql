WITH stg_sales AS MATERIALIZED {{plans/stage_sales}}
SELECT 'stg_count' AS metric, count(*) AS value FROM stg_sales
UNION ALL SELECT 'reject_count', count(*) - (SELECT count(*) FROM stg_sales) FROM {{sources/union_extracts}}
UNION ALL SELECT 'fact_count', count(*) FROM {{plans/fact_lines}}
UNION ALL SELECT 'dim_date_count', count(*) FROM {{plans/load_dim_date}}
UNION ALL SELECT 'dim_loyalty_count', count(*) FROM {{plans/load_dim_loyalty_program}}
UNION ALL SELECT 'dim_customer_count', count(*) FROM {{plans/load_dim_customer}}
UNION ALL SELECT 'dim_product_count', count(*) FROM {{plans/load_dim_product}}
UNION ALL SELECT 'dim_store_count', count(*) FROM {{plans/load_dim_store}}
UNION ALL SELECT 'distinct_customers', count(DISTINCT customer_id) FROM stg_sales
UNION ALL SELECT 'distinct_products', count(DISTINCT product_id) FROM stg_sales
