-- Each product as the latest staged sale describes it.
SELECT product_id, product_name, category, brand, unit_price,
       order_date AS last_order_date, order_id AS last_order_id
FROM stg_sales
WHERE trim(product_id, ' ') != ''
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY order_date DESC, order_id DESC, product_name DESC, category DESC, brand DESC, unit_price DESC
) = 1
