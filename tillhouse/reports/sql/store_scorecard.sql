WITH trade AS (
    SELECT store_id, sum(total_amount) AS amount, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers, max(sale_date) AS last_sale_date,
           sum(total_amount) FILTER (loyality_program_id IS NOT NULL) AS member_amount
    FROM {{reports/dated_sales}}
    GROUP BY store_id
), regulars AS (
    SELECT store_id, count(*) AS repeaters
    FROM (SELECT store_id FROM dw_sales GROUP BY store_id, customer_id HAVING count(DISTINCT order_id) >= 2)
    GROUP BY store_id
), leaders AS (
    SELECT store_id, category AS top_category
    FROM {{reports/described_sales}}
    WHERE category IS NOT NULL
    GROUP BY store_id, category
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY coalesce(sum(total_amount), 0) DESC, category) = 1
)
SELECT store_id, store_type, coalesce(amount, 0)::DECIMAL(38, 2) AS revenue, coalesce(orders, 0) AS order_count,
       coalesce(customers, 0) AS customer_count, coalesce(repeaters, 0) AS repeat_customers,
       coalesce(member_amount, 0)::DECIMAL(38, 2) AS member_revenue, last_sale_date, top_category
FROM dw_stores LEFT JOIN trade USING (store_id) LEFT JOIN regulars USING (store_id) LEFT JOIN leaders USING (store_id)
