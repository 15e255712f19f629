SELECT store_id, sale_date, count(*) AS line_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT order_id) AS order_count
FROM {{reports/dated_sales}}
GROUP BY store_id, sale_date
