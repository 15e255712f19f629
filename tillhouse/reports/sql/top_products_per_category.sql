WITH yearly AS (
    SELECT year, category, product_id, product_name, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM {{reports/described_sales}}
    GROUP BY ALL
)
SELECT year, category,
       row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id)::INT AS position,
       product_id, product_name, revenue, units
FROM yearly
QUALIFY position <= 5
