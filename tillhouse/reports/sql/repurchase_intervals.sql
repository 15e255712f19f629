WITH intervals AS (
    SELECT tier_current, full_date - lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) AS days
    FROM (SELECT DISTINCT customer_id, tier_current, full_date FROM {{reports/sales_view}} WHERE quantity > 0)
)
SELECT tier_current AS tier_level, count(*) AS interval_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(interval_count + 1) // 2]::INT AS median_days,
       list(days ORDER BY days)[(9 * interval_count + 9) // 10]::INT AS p90_days
FROM intervals
WHERE days IS NOT NULL
GROUP BY tier_current
