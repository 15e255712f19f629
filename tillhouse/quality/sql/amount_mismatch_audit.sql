SELECT sales_id, source_file, total_amount,
       order_amount::DECIMAL(38, 2) - coalesce(discount_amount, 0) + coalesce(shipping_cost, 0) AS expected_total,
       total_amount - expected_total AS difference
FROM dw_sales
WHERE order_amount IS NOT NULL AND total_amount IS DISTINCT FROM expected_total
