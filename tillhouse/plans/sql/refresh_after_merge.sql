WITH everything AS MATERIALIZED {{sources/union_extracts}},
first_half AS (
    SELECT file_name FROM (SELECT DISTINCT file_name FROM {{sources/chosen_files}})
    QUALIFY row_number() OVER (ORDER BY file_name) <= ceil(count(*) OVER () / 2)
), staged AS MATERIALIZED {{plans/stage_sales}}
SELECT 'loaded' AS phase, * FROM (
    WITH records AS (FROM everything WHERE source_file IN (FROM first_half)),
         stg_sales AS (FROM staged WHERE source_file IN (FROM first_half))
    FROM {{plans/load_totals}}
)
UNION ALL
SELECT unnest(['merged', 'refreshed']), * FROM (
    WITH records AS (FROM everything), stg_sales AS (FROM staged) FROM {{plans/load_totals}}
)
