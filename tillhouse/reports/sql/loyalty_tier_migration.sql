SELECT tier_at_sale, tier_current, count(DISTINCT customer_id) AS customer_count, count(*) AS line_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM {{reports/sales_view}}
GROUP BY tier_at_sale, tier_current
