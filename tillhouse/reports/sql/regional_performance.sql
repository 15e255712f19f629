WITH totals AS (
    SELECT CASE grouping(store_region, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'total' END AS level,
           store_region, store_id, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
           count(DISTINCT order_id) AS order_count
    FROM {{reports/described_sales}}
    GROUP BY ROLLUP (store_region, store_id)
)
SELECT *, revenue::DOUBLE / nullif(order_count, 0) AS aov,
       if(level = 'store', dense_rank() OVER (PARTITION BY level, store_region ORDER BY revenue DESC), NULL)::INT
           AS rank_in_region
FROM totals
