WITH keyed AS (
    UNPIVOT (SELECT date_key::VARCHAR AS date_key, store_id, customer_id, product_id, total_amount FROM dw_sales)
    ON date_key, store_id, customer_id, product_id INTO NAME key_column VALUE key_value
), totals AS (
    SELECT key_column, key_value, count(*) AS line_count, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM keyed
    GROUP BY ALL
)
SELECT key_column, 'hot' AS probe, key_value, line_count, revenue
FROM totals QUALIFY row_number() OVER (PARTITION BY key_column ORDER BY line_count DESC, key_value) = 1
UNION ALL
SELECT key_column, 'rare', key_value, line_count, revenue
FROM totals QUALIFY row_number() OVER (PARTITION BY key_column ORDER BY line_count, key_value) = 1
UNION ALL
SELECT 'all', 'all', NULL, count(*), coalesce(sum(total_amount), 0)::DECIMAL(38, 2) FROM dw_sales
