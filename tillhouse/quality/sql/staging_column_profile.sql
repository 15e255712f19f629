WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell)) FILTER (column_type = 'VARCHAR')::INT AS max_length
FROM cells JOIN (DESCRIBE stg_sales) USING (column_name)
GROUP BY column_name
