WITH changes AS {{plans/customer_changes}}
SELECT * EXCLUDE (differing) FROM changes WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT dw_customers.*, coalesce(action, 'unchanged')
FROM dw_customers LEFT JOIN changes USING (customer_id)
WHERE action IS DISTINCT FROM 'updated'
