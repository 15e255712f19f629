SELECT store_region, category, coalesce(sum(order_amount), 0)::DECIMAL(38, 2) AS gross,
       coalesce(sum(shipping_cost), 0)::DECIMAL(38, 2) AS shipping,
       shipping::DOUBLE / nullif(gross, 0) AS shipping_share,
       gross - coalesce(sum(discount_amount), 0) AS margin_before_shipping,
       margin_before_shipping - shipping AS margin_after_shipping
FROM {{reports/described_sales}}
GROUP BY store_region, category
