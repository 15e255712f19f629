WITH sales AS (
    SELECT *, strftime(sale_date, '%m-%d') <= strftime(max(sale_date) OVER (), '%m-%d') AS to_date
    FROM {{reports/described_sales}}
), years AS (
    SELECT store_region, year, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS year_revenue,
           coalesce(sum(total_amount) FILTER (to_date), 0)::DECIMAL(38, 2) AS ytd_revenue
    FROM sales
    GROUP BY ALL
)
SELECT later.*, earlier.ytd_revenue AS previous_ytd_revenue,
       (later.ytd_revenue - earlier.ytd_revenue)::DOUBLE / nullif(earlier.ytd_revenue, 0) AS ytd_growth
FROM years later
LEFT JOIN years earlier
    ON earlier.year = later.year - 1 AND earlier.store_region IS NOT DISTINCT FROM later.store_region
