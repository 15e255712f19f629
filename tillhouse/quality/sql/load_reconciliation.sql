WITH judged AS (
    SELECT *,
           CASE
               WHEN order_date IS NULL THEN 'undated'
               WHEN coalesce(trim(store_id, ' '), '') = '' THEN 'no_store'
               WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'no_customer'
               WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'no_product'
               ELSE 'fact'
           END AS outcome
    FROM stg_sales
)
SELECT source_file, count(*) AS staged_rows,
       count(*) FILTER (outcome = 'undated') AS undated_rows,
       count(*) FILTER (outcome = 'no_store') AS no_store_rows,
       count(*) FILTER (outcome = 'no_customer') AS no_customer_rows,
       count(*) FILTER (outcome = 'no_product') AS no_product_rows,
       count(*) FILTER (outcome = 'fact') AS fact_rows,
       coalesce(sum(total_amount) FILTER (outcome = 'fact'), 0)::DECIMAL(38, 2) AS fact_revenue,
       coalesce(sum(total_amount) FILTER (outcome != 'fact'), 0)::DECIMAL(38, 2) AS dropped_revenue
FROM judged
GROUP BY source_file
