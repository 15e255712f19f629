WITH RECURSIVE people AS (
    SELECT customer_id, dob,
           translate(
               trim(COLUMNS('^(email|first_name|last_name)$'), ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS "\1"
    FROM dw_customers
), links (near, far) AS (
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (email) WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM people a JOIN people b USING (first_name, last_name, dob)
    WHERE first_name != '' AND last_name != ''
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, far FROM reachable JOIN links ON other = near
), persons AS (
    SELECT customer_id, min(other) AS person_id FROM reachable GROUP BY customer_id
)
SELECT customer_id, person_id, count(*) OVER person AS cluster_size,
       coalesce(sum(amount) OVER person, 0)::DECIMAL(38, 2) AS person_revenue
FROM persons LEFT JOIN (SELECT customer_id, sum(total_amount) AS amount FROM dw_sales GROUP BY ALL) USING (customer_id)
WINDOW person AS (PARTITION BY person_id)
