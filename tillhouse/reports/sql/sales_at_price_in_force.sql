WITH prices AS (
    SELECT product_id, order_date AS price_date, unit_price AS list_price
    FROM stg_sales
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY order_id DESC, unit_price DESC) = 1
)
SELECT sales_id, sales.product_id, sale_date, price_date, list_price,
       (order_amount - quantity * list_price::DECIMAL(38, 2))::DECIMAL(38, 2) AS price_gap
FROM {{reports/dated_sales}} sales
ASOF LEFT JOIN prices ON sales.product_id = prices.product_id AND sale_date >= price_date
