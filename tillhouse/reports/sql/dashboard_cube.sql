SELECT grouping(year, store_region, category, tier_level)::INT AS rolled_up, year, store_region, category, tier_level,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM {{reports/described_sales}}
GROUP BY CUBE (year, store_region, category, tier_level)
