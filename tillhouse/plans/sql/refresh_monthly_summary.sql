WITH lines AS (
    SELECT date_key, store_id, total_amount, false AS is_after FROM dw_sales
    UNION ALL
    SELECT date_key, store_id, total_amount, true FROM {{plans/merged_fact_lines}}
)
SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS month_start, store_id,
       count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
       coalesce(sum(total_amount) FILTER (NOT is_after), 0)::DECIMAL(38, 2) AS revenue_before,
       coalesce(sum(total_amount) FILTER (is_after), 0)::DECIMAL(38, 2) AS revenue_after
FROM lines
GROUP BY month_start, store_id
HAVING lines_before != lines_after OR revenue_before != revenue_after
