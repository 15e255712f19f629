SELECT loyality_program_id IS NOT NULL AS is_member, tier_level, count(*) AS line_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue,
       revenue::DOUBLE / nullif((SELECT sum(total_amount) FROM dw_sales), 0) AS revenue_share
FROM {{reports/described_sales}}
GROUP BY is_member, tier_level
