WITH stg_sales AS MATERIALIZED {{plans/stage_sales}},
dw_sales AS {{plans/fact_lines}},
dw_stores AS {{plans/load_dim_store}}
SELECT * FROM {{reports/top_stores}}
