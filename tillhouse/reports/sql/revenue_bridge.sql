WITH span AS (
    SELECT min(date_key) AS first_key, max(date_key) AS last_key FROM dw_sales
), later AS (
    SELECT product_id, year, coalesce(sum(total_amount), 0) AS amount, sum(quantity) AS units
    FROM {{reports/dated_sales}}, span
    WHERE date_key >= first_key + 10000
    GROUP BY ALL
), earlier AS (
    SELECT product_id, year + 1 AS year, coalesce(sum(total_amount), 0) AS amount, sum(quantity) AS units
    FROM {{reports/dated_sales}}, span
    WHERE date_key <= last_key - 10000
    GROUP BY ALL
), paired AS (
    SELECT product_id, year, coalesce(later.amount, 0) AS current, coalesce(earlier.amount, 0) AS base,
           if(later.units > 0 AND earlier.units > 0, (later.units - earlier.units) * (base / earlier.units), NULL)
               AS volume
    FROM later FULL JOIN earlier USING (product_id, year)
)
SELECT year, category, sum(base) AS previous_revenue, coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(current - base - volume), 0) AS price_effect,
       coalesce(sum(current - base) FILTER (volume IS NULL), 0)::DECIMAL(38, 2) AS range_effect,
       sum(current) AS revenue,
       bool_or((year - 1) * 10000 + 101 < first_key OR year * 10000 + 1231 > last_key) AS is_partial
FROM paired LEFT JOIN dw_products USING (product_id), span
GROUP BY year, category
