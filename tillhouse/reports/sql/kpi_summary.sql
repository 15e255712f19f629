SELECT coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue, count(DISTINCT order_id) AS order_count,
       revenue::DOUBLE / nullif(order_count, 0) AS aov, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) AS line_count
FROM dw_sales
