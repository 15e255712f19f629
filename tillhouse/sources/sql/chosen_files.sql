-- The files that a load takes from each folder.
WITH named AS (
    SELECT *, regexp_extract(file_path, '^(.*)/', 1) AS folder, regexp_extract(file_path, '[^/]*$') AS file_name
    FROM extract_files
)
SELECT *, file_name GLOB 'sales_*.csv' AS is_fallback
FROM named
WHERE file_name GLOB 'raw_offline_retail_sales_*.csv' OR file_name GLOB 'sales_*.csv'
QUALIFY is_fallback = min(is_fallback) OVER (PARTITION BY folder)
