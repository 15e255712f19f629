SELECT *
FROM {{plans/load_dim_date}}
WHERE (date_key BETWEEN (SELECT min(date_key) FROM dw_sales) AND (SELECT max(date_key) FROM dw_sales)) IS NOT TRUE
