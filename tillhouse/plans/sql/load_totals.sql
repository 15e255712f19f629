-- What one load of "records" writes, given that it stages "stg_sales".
SELECT (SELECT count(*) FROM stg_sales) AS stg_count,
       (SELECT count(*) FROM records) - (SELECT count(*) FROM stg_sales) AS reject_count,
       count(*) AS fact_count,
       (SELECT count(*) FROM {{plans/load_dim_date}}) AS dim_date_count,
       (SELECT count(*) FROM {{plans/load_dim_loyalty_program}}) AS dim_loyalty_count,
       (SELECT count(*) FROM {{plans/load_dim_customer}}) AS dim_customer_count,
       (SELECT count(*) FROM {{plans/load_dim_product}}) AS dim_product_count,
       (SELECT count(*) FROM {{plans/load_dim_store}}) AS dim_store_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM {{plans/fact_lines}}
