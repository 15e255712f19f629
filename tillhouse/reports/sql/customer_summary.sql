SELECT customer_id, count(DISTINCT order_id) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
       revenue::DOUBLE / nullif(order_count, 0) AS aov,
       min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
FROM {{reports/dated_sales}}
GROUP BY customer_id
