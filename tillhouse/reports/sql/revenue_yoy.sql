WITH years AS {{reports/years}}
SELECT later.year, later.revenue, earlier.revenue AS previous_revenue,
       (later.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) AS growth, later.is_partial
FROM years later LEFT JOIN years earlier ON earlier.year = later.year - 1
