WITH programs AS {{plans/load_dim_loyalty_program}},
sizes (table_name, rows_before, candidate_rows, repeated_keys) AS (
    SELECT 'dw_programs', (SELECT count(*) FROM dw_programs), count(*),
           (SELECT count(*) FROM (SELECT 1 FROM programs GROUP BY loyality_program_id HAVING count(*) > 1))
    FROM programs
    UNION ALL SELECT 'dw_customers', (SELECT count(*) FROM dw_customers), count(*), 0 FROM {{plans/load_dim_customer}}
    UNION ALL SELECT 'dw_products', (SELECT count(*) FROM dw_products), count(*), 0 FROM {{plans/load_dim_product}}
    UNION ALL SELECT 'dw_stores', (SELECT count(*) FROM dw_stores), count(*), 0 FROM {{plans/load_dim_store}}
    UNION ALL SELECT 'dw_sales', (SELECT count(*) FROM dw_sales), count(*), 0 FROM {{plans/fact_lines}}
)
SELECT *, max(repeated_keys) OVER () = 0 AS published, if(published, candidate_rows, rows_before) AS rows_after
FROM sizes
