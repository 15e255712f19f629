"""Denormalized reporting view of the snowflake schema, and dimension joins shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_weekend, date_key_to_date
from tillhouse.operators.lookup import lookup_join
from tillhouse.schema import MEASURES, PROGRAM_ID


def with_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the ``store_region`` of each row's store."""
    return lookup_join(sales, stores.select("store_id", "store_region"), "store_id")


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's product."""
    return lookup_join(sales, products.select("product_id", "category"), "product_id")


def with_tier(
    df: DataFrame, programs: DataFrame, output_col: str = "tier_level"
) -> DataFrame:
    """Add the tier of each row's program: the tier at sale for fact rows, or the current tier for customers."""
    return lookup_join(df, _select_tiers(programs, output_col), PROGRAM_ID)


def _select_tiers(programs: DataFrame, output_col: str) -> DataFrame:
    return programs.select(PROGRAM_ID, F.col("tier_level").alias(output_col))


def get_sales_date_range(sales: DataFrame) -> tuple[Column, Column]:
    """Return the first and last sale dates as scalar subqueries, usable in any other DataFrame."""
    first_day, last_day = (
        sales.select(date_key_to_date(agg_fn("date_key"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    return first_day, last_day


def sales_view(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    programs: DataFrame,
) -> DataFrame:
    """Return one row per fact row with its dimension attributes, tier at sale and current tier.

    Filters on the result are pushed down to the fact table scan.
    """
    customer_dim = customers.withColumnRenamed(PROGRAM_ID, "current_program")
    # Join the two dimensions that may need a shuffle first, while the rows are still narrow.
    dimensions = {
        "customer_id": customer_dim.select(
            "customer_id", "gender", "customer_city", "current_program"
        ),
        "product_id": products.select(
            "product_id", "product_name", "category", "brand"
        ),
        "store_id": stores.select("store_id", "store_name", "store_region"),
        PROGRAM_ID: _select_tiers(programs, "tier_at_sale"),
        "current_program": _select_tiers(programs, "tier_current").withColumnRenamed(
            PROGRAM_ID, "current_program"
        ),
    }
    # Estimate skew in the current program from the program at sale, which has a similar distribution.
    skew_reference = sales.withColumn("current_program", F.col(PROGRAM_ID))
    joined = sales
    for join_key, dimension in dimensions.items():
        joined = lookup_join(
            joined, dimension, join_key, skew_of=skew_reference, spread_by="sales_id"
        )
    return joined.withColumn("full_date", date_key_to_date()).select(
        "sales_id",
        "order_id",
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        is_weekend("full_date").alias("is_weekend"),
        *("store_id", "store_name", "store_region"),
        *("customer_id", "gender", "customer_city"),
        *("product_id", "product_name", "category", "brand"),
        *("tier_at_sale", "tier_current"),
        *MEASURES,
    )
