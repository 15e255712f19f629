SELECT customer_id, (max(last_purchase) OVER () - last_purchase)::INT AS recency_days, order_count, revenue
FROM {{reports/customer_summary}}
