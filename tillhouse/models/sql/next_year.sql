-- The forecast from the months in the table "training", with each month's revenue a year before.
WITH centred AS (
    SELECT *, avg(x) OVER season AS mean_x, avg(y) OVER season AS mean_y
    FROM training
    WINDOW season AS (PARTITION BY store_region, month(month_start))
)
SELECT store_region, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
       mean_y + (x + 12 - mean_x) * sum((x - mean_x) * (y - mean_y)) OVER region / sum((x - mean_x) ** 2) OVER region
           AS forecast_revenue,
       y AS year_before
FROM centred
WINDOW region AS (PARTITION BY store_region)
QUALIFY x > max(x) OVER region - 12 AND count(*) OVER region >= 24
