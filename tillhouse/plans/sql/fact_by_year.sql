SELECT (date_key // 10000)::INT AS year, count(*) AS line_count, count(DISTINCT sales_id) AS distinct_ids,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM dw_sales
GROUP BY ALL
