WITH aged AS (
    SELECT *, year - year(dob) - (strftime(sale_date, '%m-%d') < strftime(dob, '%m-%d'))::INT AS age
    FROM {{reports/dated_sales}} LEFT JOIN dw_customers USING (customer_id)
)
SELECT gender,
       CASE
           WHEN dob IS NULL OR dob > sale_date OR age > 110 THEN 'unknown'
           WHEN age < 25 THEN 'under_25'
           WHEN age < 35 THEN '25_34'
           WHEN age < 45 THEN '35_44'
           WHEN age < 55 THEN '45_54'
           WHEN age < 65 THEN '55_64'
           ELSE '65_plus'
       END AS age_band,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM aged
GROUP BY gender, age_band
