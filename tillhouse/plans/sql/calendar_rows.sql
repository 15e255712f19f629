-- The calendar columns of the table "days".
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
       month(full_date)::INT AS month, monthname(full_date) AS month_name, day(full_date)::INT AS day,
       (dayofweek(full_date) + 1)::INT AS day_of_week, dayname(full_date) AS day_name,
       quarter(full_date)::INT AS quarter, isodow(full_date) >= 6 AS is_weekend
FROM days
