SELECT 'kpi_summary' AS report_name, count(*) AS row_count, sum(revenue) AS control_total
FROM {{reports/kpi_summary}}
UNION ALL
SELECT 'regional_performance', count(*), sum(revenue) FILTER (level = 'store') FROM {{reports/regional_performance}}
UNION ALL
SELECT 'category_brand_contribution', count(*), sum(revenue) FROM {{reports/category_brand_contribution}}
UNION ALL
SELECT 'revenue_yoy', count(*), sum(revenue) FROM {{reports/revenue_yoy}}
UNION ALL
SELECT 'revenue_mom', count(*), sum(revenue) FROM {{reports/revenue_mom}}
UNION ALL
SELECT 'loyalty_tier_revenue', count(*), sum(revenue) FROM {{reports/loyalty_tier_revenue}}
UNION ALL
SELECT 'shipping_margin_impact', count(*), sum(shipping) FROM {{reports/shipping_margin_impact}}
