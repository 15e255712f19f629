"""Entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    baskets,
    cube,
    customers,
    dashboard,
    identity,
    loyalty,
    margins,
    products,
    sketches,
    stores,
    trends,
    view,
)
from tillhouse.runtime import new_scratch_path
from tillhouse.schema import CUSTOMERS, FACT, PRODUCTS, PROGRAMS, STAGING, STORES
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its dimensions, including the loyalty tier at sale and the current tier."""
    return view.sales_view(
        *read_tables(spark, data_dir, FACT, CUSTOMERS, PRODUCTS, STORES, PROGRAMS)
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count, average order value, units and line count."""
    return dashboard.kpi_summary(read_table(spark, data_dir, FACT))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by revenue."""
    return stores.top_stores(*read_tables(spark, data_dir, FACT, STORES))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores within their region, with regional subtotals and a grand total."""
    return stores.regional_performance(*read_tables(spark, data_dir, FACT, STORES))


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with rolling and year-to-date totals."""
    return stores.store_rolling_revenue(read_table(spark, data_dir, FACT))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth, excluding the effect of store openings and closures."""
    return stores.same_store_growth(*read_tables(spark, data_dir, FACT, STORES))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for every store."""
    return stores.store_scorecard(*read_tables(spark, data_dir, FACT, STORES, PRODUCTS))


def category_brand_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share of category revenue and of total revenue."""
    return products.category_brand_contribution(
        *read_tables(spark, data_dir, FACT, PRODUCTS)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per year and category."""
    return products.top_products_per_category(
        *read_tables(spark, data_dir, FACT, PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share."""
    return products.product_abc_classes(read_table(spark, data_dir, FACT))


def sales_at_price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the list price as of its date."""
    return products.sales_at_effective_price(
        *read_tables(spark, data_dir, FACT, STAGING)
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit return rates and refund rates by year and category."""
    return products.return_rates(*read_tables(spark, data_dir, FACT, PRODUCTS))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and range effects."""
    return products.revenue_bridge(*read_tables(spark, data_dir, FACT, PRODUCTS))


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with confidence and lift."""
    return baskets.basket_product_pairs(read_table(spark, data_dir, FACT))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of three to five products."""
    return baskets.frequent_product_sets(read_table(spark, data_dir, FACT))


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by gross minus discount and shipping."""
    return margins.category_profit(*read_tables(spark, data_dir, FACT, PRODUCTS))


def shipping_margin_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping's share of gross and its impact on margin, by region and category."""
    return margins.shipping_margin_impact(
        *read_tables(spark, data_dir, FACT, STORES, PRODUCTS)
    )


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per line by discount band."""
    return margins.discount_impact(read_table(spark, data_dir, FACT))


def loyalty_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by loyalty tier at the time of sale."""
    return loyalty.loyalty_tier_revenue(*read_tables(spark, data_dir, FACT, PROGRAMS))


def loyalty_repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of repeat customers per tier."""
    return loyalty.loyalty_repeat_sales(*read_tables(spark, data_dir, FACT, PROGRAMS))


def loyalty_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tier at the time of sale with the customer's current tier."""
    return loyalty.loyalty_tier_migration(
        *read_tables(spark, data_dir, FACT, CUSTOMERS, PROGRAMS)
    )


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years by revenue, with a trend and a projection."""
    return trends.yearly_performance(read_table(spark, data_dir, FACT))


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue with year-over-year growth."""
    return trends.revenue_yoy(read_table(spark, data_dir, FACT))


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year growth."""
    return trends.revenue_mom(read_table(spark, data_dir, FACT))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend sales."""
    return trends.weekday_vs_weekend(read_table(spark, data_dir, FACT))


def year_to_date_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue by region and year, using the latest sale's month and day as the cutoff."""
    return trends.year_to_date_comparison(*read_tables(spark, data_dir, FACT, STORES))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a region's revenue deviates sharply from its recent baseline."""
    return trends.daily_revenue_anomalies(*read_tables(spark, data_dir, FACT, STORES))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, and first and last purchase per customer."""
    return customers.customer_summary(read_table(spark, data_dir, FACT))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores from 1 to 5."""
    return customers.customer_rfm_scores(read_table(spark, data_dir, FACT))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return customers.cohort_retention(read_table(spark, data_dir, FACT))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between customer purchases by loyalty tier."""
    return customers.repurchase_intervals(
        *read_tables(spark, data_dir, FACT, CUSTOMERS, PROGRAMS)
    )


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and customer count by gender and age."""
    return customers.customer_demographics(
        *read_tables(spark, data_dir, FACT, CUSTOMERS)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that belong to the same person."""
    return identity.customer_identity_clusters(
        *read_tables(spark, data_dir, CUSTOMERS, FACT)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per year and region."""
    return sketches.order_value_quantiles(*read_tables(spark, data_dir, FACT, STORES))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which stores, customers and products appear on at least 1% of sales lines."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, FACT))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and estimate distinct customers and orders from the sketches alone."""
    monthly_sketches = sketches.build_monthly_sketches(
        *read_tables(spark, data_dir, FACT, STORES)
    )
    return sketches.distinct_rollup(
        _publish_scratch_table(sketches.MONTHLY_SKETCHES, monthly_sketches)
    )


def customer_loyalty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's SCD Type 2 membership history."""
    return _publish_scratch_table(
        loyalty.HISTORY,
        loyalty.customer_loyalty_history(read_table(spark, data_dir, FACT)),
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard metrics for every combination of filters."""
    return _publish_scratch_table(
        cube.CUBE,
        cube.dashboard_cube(
            *read_tables(spark, data_dir, FACT, STORES, PRODUCTS, PROGRAMS)
        ),
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven dashboard tables and return their control totals."""
    return dashboard.refresh_dashboard(
        spark, data_dir, new_scratch_path(spark, "dashboard")
    )


def _publish_scratch_table(table_name: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as a table in a new warehouse in shared scratch space and return the table."""
    warehouse = Warehouse.scratch(rows.sparkSession)
    table = warehouse.replace(table_name, rows)
    warehouse.publish()
    return table
