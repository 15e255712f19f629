SELECT year, category,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       coalesce(sum(total_amount) FILTER (quantity > 0), 0)::DECIMAL(38, 2) AS takings,
       coalesce(-sum(total_amount) FILTER (quantity < 0), 0)::DECIMAL(38, 2) AS refunds,
       units_returned / nullif(units_sold, 0) AS unit_return_rate,
       refunds::DOUBLE / nullif(takings, 0) AS refund_rate
FROM {{reports/described_sales}}
GROUP BY year, category
