WITH growth (table_name, rows_before, added) AS (
    SELECT 'dw_dates', last_day - first_day + 1,
           greatest(first_day - first_new, 0) + greatest(last_new - last_day, 0)
    FROM (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM {{reports/dated_sales}}),
         (SELECT min(order_date) AS first_new, max(order_date) AS last_new FROM stg_sales)
    UNION ALL
    SELECT 'dw_programs', (SELECT count(*) FROM dw_programs), count(DISTINCT loyality_program_id)
    FROM {{plans/load_dim_loyalty_program}} ANTI JOIN dw_programs USING (loyality_program_id)
    UNION ALL
    SELECT 'dw_customers', (SELECT count(*) FROM dw_customers), count(*)
    FROM {{plans/load_dim_customer}} ANTI JOIN dw_customers USING (customer_id)
    UNION ALL
    SELECT 'dw_products', (SELECT count(*) FROM dw_products), count(*)
    FROM {{plans/load_dim_product}} ANTI JOIN dw_products USING (product_id)
    UNION ALL
    SELECT 'dw_stores', (SELECT count(*) FROM dw_stores), count(*)
    FROM {{plans/load_dim_store}} ANTI JOIN dw_stores USING (store_id)
    UNION ALL
    SELECT 'dw_sales', (SELECT count(*) FROM dw_sales), count(*) - (SELECT count(*) FROM dw_sales)
    FROM {{plans/merged_fact_lines}}
)
SELECT table_name, rows_before, rows_before + added AS rows_after FROM growth
