WITH records AS {{sources/union_extracts}}
SELECT source_file, count(*) FILTER (reasons = '') AS staged_rows, count(*) FILTER (reasons != '') AS rejected_rows,
       count(*) FILTER (reasons = '' AND typed_order_date IS NULL) AS undated_rows,
       coalesce(sum(typed_total_amount) FILTER (reasons = ''), 0)::DECIMAL(38, 2) AS revenue
FROM {{plans/typed_records}}
WHERE source_file GLOB 'raw_offline_retail_sales_*.csv'
GROUP BY source_file
