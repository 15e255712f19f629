"""Loyalty tier reports. The fact table holds the program at the time of sale; the customer table holds the current one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_date
from tillhouse.functions.measures import (
    line_count,
    money_sum,
    order_count,
    safe_divide,
    revenue,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.reports.view import with_tier
from tillhouse.schema import PROGRAM_ID

HISTORY = "dw_loyalty_history"

_MEMBERSHIP_COLUMNS = ("is_member", "tier_level")


def _with_membership(df: DataFrame, programs: DataFrame) -> DataFrame:
    """Add the tier and ``is_member``, which distinguishes non-members from members with an unknown tier."""
    return with_tier(df, programs).withColumn("is_member", F.isnotnull(PROGRAM_ID))


def loyalty_tier_revenue(sales: DataFrame, programs: DataFrame) -> DataFrame:
    """Return line count, revenue and revenue share by tier at the time of sale."""
    tier_totals = (
        _with_membership(sales, programs)
        .groupBy(*_MEMBERSHIP_COLUMNS)
        .agg(line_count(), revenue())
    )
    return tier_totals.withColumn(
        "revenue_share",
        safe_divide("revenue", F.sum("revenue").over(Window.partitionBy())),
    )


def loyalty_repeat_sales(sales: DataFrame, programs: DataFrame) -> DataFrame:
    """Return the count and revenue of repeat customers (two or more orders in the tier) for each tier."""
    customer_totals = (
        _with_membership(sales, programs)
        .groupBy(*_MEMBERSHIP_COLUMNS, "customer_id")
        .agg(order_count(), revenue())
    )
    is_repeat = F.col("order_count") >= 2
    return customer_totals.groupBy(*_MEMBERSHIP_COLUMNS).agg(
        F.count("*").alias("customer_count"),
        F.count_if(is_repeat).alias("repeat_customers"),
        safe_divide(F.count_if(is_repeat), F.count("*")).alias("repeat_rate"),
        money_sum(F.when(is_repeat, F.col("revenue"))).alias("repeat_revenue"),
    )


def loyalty_tier_migration(
    sales: DataFrame, customers: DataFrame, programs: DataFrame
) -> DataFrame:
    """Return customer count, line count and revenue by tier at the time of sale and current tier."""
    by_customer_tier = with_tier(sales, programs, "tier_at_sale").groupBy(
        "customer_id", "tier_at_sale"
    )
    return (
        by_customer_tier.agg(line_count(), revenue())
        .join(with_tier(customers, programs, "tier_current"), "customer_id", "left")
        .groupBy("tier_at_sale", "tier_current")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def customer_loyalty_history(sales: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 membership history from the program recorded on their sales.

    The last order of each day determines that day's program, and a null program is tracked as its own
    state. ``valid_to`` is exclusive, and null for the current version.
    """
    sales_lines = sales.select(
        "customer_id", "date_key", "order_id", "sales_id", PROGRAM_ID
    )
    daily_programs = latest_per_key(
        sales_lines, ["customer_id", "date_key"], ["order_id", "sales_id"]
    )
    window = Window.partitionBy("customer_id").orderBy("date_key")
    is_period_start = (F.row_number().over(window) == 1) | ~F.col(
        PROGRAM_ID
    ).eqNullSafe(F.lag(PROGRAM_ID).over(window))
    period_starts = daily_programs.withColumn("starts_period", is_period_start).filter(
        "starts_period"
    )
    return period_starts.select(
        "customer_id",
        F.row_number().over(window).alias("version"),
        PROGRAM_ID,
        date_key_to_date().alias("valid_from"),
        F.lead(date_key_to_date()).over(window).alias("valid_to"),
    ).withColumn("is_current", F.isnull("valid_to"))
