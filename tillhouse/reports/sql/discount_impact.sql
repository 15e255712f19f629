WITH oriented AS (
    SELECT *, abs(order_amount)::DECIMAL(38, 2) AS gross,
           coalesce(discount_amount, 0)::DECIMAL(38, 2) * sign(order_amount) AS discount
    FROM dw_sales
), bands AS (
    SELECT CASE
               WHEN gross IS NULL OR gross = 0 OR discount < 0 THEN 'unknown'
               WHEN discount = 0 THEN 'none'
               WHEN discount * 100 <= gross * 5 THEN 'up_to_5'
               WHEN discount * 100 <= gross * 10 THEN 'up_to_10'
               ELSE 'over_10'
           END AS band,
           count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue, revenue::DOUBLE / line_count AS revenue_per_line
    FROM oriented
    GROUP BY band
)
SELECT *, revenue_per_line / nullif((SELECT revenue_per_line FROM bands WHERE band = 'none'), 0) - 1 AS change_vs_none
FROM bands
