-- The all-text table "records" with a typed_ column for each number and date, and the reasons to reject it.
WITH stripped AS (
    SELECT *,
           regexp_replace(
               COLUMNS('^(quantity|.*_amount|shipping_cost|unit_price|points_multiplier|annual_fee)$'),
               '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
           ) AS "number_\1",
           regexp_replace(
               COLUMNS('^(order_date|store_opening_date|dob)$'), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
           ) AS "date_\1"
    FROM records
), plain AS (
    SELECT *,
           regexp_extract(
               regexp_replace(translate(COLUMNS('^number_(.*)'), ',$%', ''), '(?s)^\((.*)\)$', '-\1'),
               '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1
           ) AS "plain_\1",
           regexp_extract(
               translate(regexp_replace(COLUMNS('^date_(.*)'), '(?s)[ T].*', ''), '/.', '--'),
               '^([0-9][0-9]?-[0-9][0-9]?-[0-9]{4}|[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?)$'
           ).replace('0000', 'none') AS "dashed_\1"
    FROM stripped
), typed AS (
    SELECT *,
           TRY_CAST(trunc(TRY_CAST(plain_quantity AS DECIMAL(38, 20))) AS INT) AS typed_quantity,
           TRY_CAST(COLUMNS('^plain_(.*_amount|shipping_cost|unit_price|annual_fee)') AS DECIMAL(18, 2)) AS "typed_\1",
           TRY_CAST(plain_points_multiplier AS DECIMAL(9, 2)) AS typed_points_multiplier,
           if(
               regexp_matches(COLUMNS('^dashed_(.*)'), '^[0-9]{4}'),
               try_strptime(COLUMNS('^dashed_(.*)'), '%Y-%m-%d'),
               try_strptime(COLUMNS('^dashed_(.*)'), ['%d-%m-%Y', '%m-%d-%Y'])
           )::DATE AS "typed_\1"
    FROM plain
)
SELECT *,
       concat_ws(
           ',',
           if(length(order_id) > 50, 'order_id', NULL),
           if(length(store_id) > 50, 'store_id', NULL),
           if(length(customer_id) > 50, 'customer_id', NULL),
           if(length(product_id) > 50, 'product_id', NULL),
           if(plain_quantity != '' AND typed_quantity IS NULL, 'quantity', NULL),
           if(plain_order_amount != '' AND typed_order_amount IS NULL, 'order_amount', NULL),
           if(plain_discount_amount != '' AND typed_discount_amount IS NULL, 'discount_amount', NULL),
           if(plain_shipping_cost != '' AND typed_shipping_cost IS NULL, 'shipping_cost', NULL),
           if(plain_total_amount != '' AND typed_total_amount IS NULL, 'total_amount', NULL),
           if(length(store_name) > 255, 'store_name', NULL),
           if(length(store_type) > 100, 'store_type', NULL),
           if(length(store_address) > 255, 'store_address', NULL),
           if(length(store_city) > 100, 'store_city', NULL),
           if(length(store_state) > 100, 'store_state', NULL),
           if(length(store_zip_code) > 20, 'store_zip_code', NULL),
           if(length(store_country) > 100, 'store_country', NULL),
           if(length(store_region) > 50, 'store_region', NULL),
           if(length(store_manager_name) > 255, 'store_manager_name', NULL),
           if(length(first_name) > 100, 'first_name', NULL),
           if(length(last_name) > 100, 'last_name', NULL),
           if(length(gender) > 20, 'gender', NULL),
           if(length(email) > 255, 'email', NULL),
           if(length(customer_address) > 255, 'customer_address', NULL),
           if(length(customer_city) > 100, 'customer_city', NULL),
           if(length(customer_state) > 100, 'customer_state', NULL),
           if(length(customer_zip_code) > 20, 'customer_zip_code', NULL),
           if(length(customer_country) > 100, 'customer_country', NULL),
           if(length(loyality_program_id) > 50, 'loyality_program_id', NULL),
           if(length(product_name) > 255, 'product_name', NULL),
           if(length(category) > 100, 'category', NULL),
           if(length(brand) > 100, 'brand', NULL),
           if(plain_unit_price != '' AND typed_unit_price IS NULL, 'unit_price', NULL),
           if(length(program_name) > 255, 'program_name', NULL),
           if(length(tier_level) > 50, 'tier_level', NULL),
           if(plain_points_multiplier != '' AND typed_points_multiplier IS NULL, 'points_multiplier', NULL),
           if(plain_annual_fee != '' AND typed_annual_fee IS NULL, 'annual_fee', NULL),
           if(length(source_file) > 255, 'source_file', NULL)
       ) AS reasons
FROM typed
