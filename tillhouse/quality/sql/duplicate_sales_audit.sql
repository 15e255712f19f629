WITH copies AS (
    SELECT * EXCLUDE (source_file), count(*) AS copy_count, count(DISTINCT source_file) AS file_count,
           min(source_file) AS first_file
    FROM stg_sales
    GROUP BY ALL
)
SELECT order_date, order_id, customer_id, product_id, copy_count, file_count, first_file,
       (coalesce(total_amount, 0)::DECIMAL(38, 2) * (copy_count - 1))::DECIMAL(38, 2) AS surplus_revenue
FROM copies
WHERE copy_count > 1
