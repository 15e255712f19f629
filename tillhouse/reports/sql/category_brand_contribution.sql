WITH brands AS (
    SELECT category, brand, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS revenue
    FROM {{reports/described_sales}}
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS total_share
FROM brands
