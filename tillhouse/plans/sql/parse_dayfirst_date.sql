WITH records AS (SELECT * FROM extract_rows)
SELECT row_id, typed_order_date AS order_date, typed_store_opening_date AS store_opening_date, typed_dob AS dob
FROM {{plans/typed_records}}
