WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM dw_sales WHERE order_id IS NOT NULL AND quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       basket_count / a.baskets AS confidence_a_to_b, basket_count / b.baskets AS confidence_b_to_a,
       basket_count::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents) / a.baskets / b.baskets AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING basket_count >= 3
