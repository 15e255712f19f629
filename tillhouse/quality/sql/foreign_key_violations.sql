WITH orphans (child_table, key_column, key_value) AS (
    SELECT 'dw_sales', 'loyality_program_id', loyality_program_id
    FROM dw_sales ANTI JOIN dw_programs USING (loyality_program_id)
    UNION ALL
    SELECT 'dw_sales', 'customer_id', customer_id
    FROM dw_sales ANTI JOIN dw_customers USING (customer_id)
    UNION ALL
    SELECT 'dw_sales', 'product_id', product_id
    FROM dw_sales ANTI JOIN dw_products USING (product_id)
    UNION ALL
    SELECT 'dw_sales', 'store_id', store_id
    FROM dw_sales ANTI JOIN dw_stores USING (store_id)
    UNION ALL
    SELECT 'dw_customers', 'loyality_program_id', loyality_program_id
    FROM dw_customers ANTI JOIN dw_programs USING (loyality_program_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
