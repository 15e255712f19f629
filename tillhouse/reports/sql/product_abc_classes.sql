WITH products AS (
    SELECT product_id, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue FROM dw_sales GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS earned,
           sum(revenue) FILTER (revenue > 0) OVER () AS whole
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, if(revenue > 0, earned::DOUBLE / whole, NULL) AS cumulative_share,
       CASE
           WHEN revenue > 0 AND earned * 100 <= whole * 80 THEN 'A'
           WHEN revenue > 0 AND earned * 100 <= whole * 95 THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
