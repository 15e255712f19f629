WITH totals AS (
    SELECT store_id, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue, count(DISTINCT order_id) AS order_count
    FROM dw_sales
    GROUP BY store_id
)
SELECT row_number() OVER (ORDER BY revenue DESC, store_id)::INT AS position, store_id, store_name, store_region,
       revenue, order_count
FROM totals LEFT JOIN dw_stores USING (store_id)
ORDER BY position
LIMIT 10
