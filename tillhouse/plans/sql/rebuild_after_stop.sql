WITH stg_sales AS MATERIALIZED {{plans/stage_sales}}
SELECT source_file, count(*) AS line_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
       min(date_key) AS first_date_key, max(date_key) AS last_date_key, 0::BIGINT AS orphan_lines
FROM {{plans/fact_lines}}
GROUP BY source_file
