WITH changes (dimension, member_id, action, member_name, differing) AS (
    SELECT 'product', product_id, action, product_name, differing FROM {{plans/product_changes}}
    UNION ALL
    SELECT 'store', store_id, action, store_name, differing FROM {{plans/store_changes}}
)
SELECT dimension, member_id, action, member_name, if(action = 'updated', differing, NULL) AS changed_columns
FROM changes
WHERE action IN ('inserted', 'updated')
