WITH spellings AS (
    SELECT key_column, spelling, count(*) AS line_count,
           translate(rtrim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded_key
    FROM (
        UNPIVOT (SELECT store_id, customer_id, product_id, loyality_program_id FROM stg_sales)
        ON COLUMNS(*) INTO NAME key_column VALUE spelling
    )
    WHERE trim(spelling, ' ') != ''
    GROUP BY key_column, spelling
)
SELECT key_column, spelling, folded_key, count(*) OVER (PARTITION BY key_column, folded_key) AS spelling_count,
       line_count
FROM spellings
QUALIFY spelling_count > 1
