WITH customers AS (
    SELECT loyality_program_id IS NOT NULL AS is_member, tier_level, customer_id,
           count(DISTINCT order_id) >= 2 AS repeats, sum(total_amount) AS amount
    FROM {{reports/described_sales}}
    GROUP BY ALL
)
SELECT is_member, tier_level, count(*) AS customer_count, count(*) FILTER (repeats) AS repeat_customers,
       repeat_customers / customer_count AS repeat_rate,
       coalesce(sum(amount) FILTER (repeats), 0)::DECIMAL(38, 2) AS repeat_revenue
FROM customers
GROUP BY is_member, tier_level
