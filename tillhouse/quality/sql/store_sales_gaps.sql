WITH days AS (SELECT DISTINCT store_id, sale_date FROM {{reports/dated_sales}})
SELECT store_id, sale_date + 1 AS gap_start,
       lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days
FROM days
QUALIFY gap_days >= 7
