WITH records AS (SELECT * FROM extract_rows)
SELECT row_number() OVER (ORDER BY row_id)::INT AS position, row_id, source_file,
       split_part(reasons, ',', 1) AS first_reason,
       quantity, order_amount, discount_amount, shipping_cost, total_amount, unit_price, points_multiplier,
       annual_fee
FROM {{plans/typed_records}}
WHERE reasons != ''
ORDER BY row_id
LIMIT 10
