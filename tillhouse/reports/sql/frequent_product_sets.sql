WITH contents AS (
    SELECT DISTINCT order_id, product_id FROM dw_sales WHERE order_id IS NOT NULL AND quantity > 0
), singles AS (
    SELECT order_id, [product_id] AS items FROM contents
), pairs AS (
    SELECT order_id, list_append(items, product_id) AS items
    FROM singles JOIN contents USING (order_id)
    WHERE product_id > singles.items[-1]
    QUALIFY count(*) OVER (PARTITION BY singles.items, product_id) >= 5
), triples AS (
    SELECT order_id, list_append(items, product_id) AS items
    FROM pairs JOIN contents USING (order_id)
    WHERE product_id > pairs.items[-1]
    QUALIFY count(*) OVER (PARTITION BY pairs.items, product_id) >= 5
), fours AS (
    SELECT order_id, list_append(items, product_id) AS items
    FROM triples JOIN contents USING (order_id)
    WHERE product_id > triples.items[-1]
    QUALIFY count(*) OVER (PARTITION BY triples.items, product_id) >= 5
), fives AS (
    SELECT order_id, list_append(items, product_id) AS items
    FROM fours JOIN contents USING (order_id)
    WHERE product_id > fours.items[-1]
    QUALIFY count(*) OVER (PARTITION BY fours.items, product_id) >= 5
)
SELECT array_to_string(items, ',') AS products, len(items)::INT AS set_size, count(*) AS basket_count
FROM (FROM triples UNION ALL FROM fours UNION ALL FROM fives)
GROUP BY items
