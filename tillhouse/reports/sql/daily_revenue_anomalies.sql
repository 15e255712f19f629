WITH sales AS {{reports/described_sales}},
span AS (SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) AS days FROM sales),
daily AS (
    SELECT store_region, sale_date, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM (
        SELECT store_region, sale_date, total_amount FROM sales
        UNION ALL
        SELECT store_region, unnest((SELECT days FROM span))::DATE, 0 FROM (SELECT DISTINCT store_region FROM sales)
    )
    GROUP BY ALL
), compared AS (
    SELECT *, list_sort(list(revenue) OVER weeks_before) AS history
    FROM daily
    WINDOW weeks_before AS (
        PARTITION BY store_region, isodow(sale_date) ORDER BY sale_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
)
SELECT store_region, sale_date, revenue, ((history[4] + history[5]) * 0.5)::DECIMAL(38, 3) AS baseline,
       CASE WHEN revenue > baseline * 3 THEN 'high' WHEN revenue * 3 < baseline THEN 'low' END AS direction
FROM compared
WHERE len(history) = 8 AND baseline > 0 AND direction IS NOT NULL
