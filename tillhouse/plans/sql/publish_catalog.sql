WITH figures AS (
    SELECT 'standing' AS phase,
           [
               (SELECT count(*) FROM stg_sales), coalesce(max(sale_date) - min(sale_date) + 1, 0),
               (SELECT count(*) FROM dw_programs), (SELECT count(*) FROM dw_customers),
               (SELECT count(*) FROM dw_products), (SELECT count(*) FROM dw_stores), count(*)
           ] AS counts,
           (SELECT coalesce(sum(total_amount), 0) FROM stg_sales) AS staged, coalesce(sum(total_amount), 0) AS sold
    FROM {{reports/dated_sales}}
    UNION ALL
    FROM (
        WITH stg_sales AS MATERIALIZED {{plans/stage_sales}}, records AS (FROM stg_sales)
        SELECT 'reloaded',
               [
                   stg_count, dim_date_count, dim_loyalty_count, dim_customer_count, dim_product_count,
                   dim_store_count, fact_count
               ],
               (SELECT coalesce(sum(total_amount), 0) FROM stg_sales), revenue
        FROM {{plans/load_totals}}
    )
)
SELECT phase,
       unnest([
           'stg.SalesRaw', 'dw.DimDate', 'dw.DimLoyaltyProgram', 'dw.DimCustomer', 'dw.DimProduct', 'dw.DimStore',
           'dw.FactSales'
       ]) AS table_name,
       unnest(counts) AS row_count,
       unnest([staged, NULL, NULL, NULL, NULL, NULL, sold])::DECIMAL(38, 2) AS revenue
FROM figures
