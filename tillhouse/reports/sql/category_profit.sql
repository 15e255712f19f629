WITH categories AS (
    SELECT category, coalesce(sum(order_amount), 0)::DECIMAL(38, 2) AS gross,
           coalesce(sum(discount_amount), 0)::DECIMAL(38, 2) AS discount,
           coalesce(sum(shipping_cost), 0)::DECIMAL(38, 2) AS shipping, gross - discount - shipping AS margin_proxy
    FROM {{reports/described_sales}}
    GROUP BY category
)
SELECT *, margin_proxy::DOUBLE / nullif(gross, 0) AS margin_rate,
       dense_rank() OVER (ORDER BY margin_proxy DESC)::INT AS margin_rank
FROM categories
