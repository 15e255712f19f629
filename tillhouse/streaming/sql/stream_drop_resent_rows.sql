SELECT DISTINCT order_date, order_id, store_id, customer_id, product_id,
       quantity, order_amount, discount_amount, shipping_cost, total_amount
FROM stg_sales
