-- The fact with the date that each key spells.
SELECT *, make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS sale_date,
       date_trunc('month', sale_date)::DATE AS month_start, year(sale_date)::INT AS year
FROM dw_sales
