-- Each region's revenue in every month that the data covers in full.
WITH sales AS {{reports/described_sales}},
spanned AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start,
           min(sale_date) AS first_day, max(sale_date) AS last_day
    FROM sales
), complete AS (
    SELECT list(month_start) AS starts
    FROM spanned
    WHERE month_start >= first_day AND last_day(month_start) <= last_day
), grid AS (
    SELECT store_region, unnest((SELECT starts FROM complete)) AS month_start
    FROM (SELECT DISTINCT store_region FROM sales)
)
SELECT grid.*, year(grid.month_start) * 12 + month(grid.month_start) AS x, coalesce(sum(total_amount), 0) AS y
FROM grid
LEFT JOIN sales ON sales.month_start = grid.month_start AND sales.store_region IS NOT DISTINCT FROM grid.store_region
GROUP BY ALL
