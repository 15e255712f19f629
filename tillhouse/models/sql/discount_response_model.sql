WITH lines AS (
    SELECT category, quantity,
           (coalesce(discount_amount, 0)::DECIMAL(38, 2) * 100)::BIGINT / (order_amount::DECIMAL(38, 2) * 100)::BIGINT
               AS rate
    FROM {{reports/described_sales}}
    WHERE quantity > 0 AND order_amount > 0 AND coalesce(discount_amount, 0) BETWEEN 0 AND order_amount
)
SELECT category, count(*) AS line_count,
       if(count(DISTINCT rate) > 1, regr_slope(quantity, rate), NULL) AS slope,
       if(count(DISTINCT rate) > 1, regr_intercept(quantity, rate), NULL) AS intercept,
       if(intercept > 0, 0.9 * (intercept + 0.1 * slope) / intercept, NULL) AS revenue_index_at_10
FROM lines
GROUP BY category
