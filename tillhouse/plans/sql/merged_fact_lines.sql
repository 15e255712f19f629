-- The standing fact after a delivery is merged into it, without sales_id.
SELECT * EXCLUDE (sales_id), false AS is_new FROM dw_sales WHERE source_file NOT IN (SELECT source_file FROM stg_sales)
UNION ALL
SELECT *, true FROM {{plans/fact_lines}}
