"""Reports on the margin impact of discounts and shipping.

The extracts have no cost of goods, so margin is a proxy: gross minus discount and shipping.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    line_count,
    money_sum,
    safe_divide,
    revenue,
    net_units,
)
from tillhouse.reports.view import with_region

_AMOUNT_COLUMNS = {
    "gross": "order_amount",
    "discount": "discount_amount",
    "shipping": "shipping_cost",
}


def _sum_amounts_by_category(
    sales: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum gross, discount and shipping by category and ``group_cols``, pre-aggregating by product before the join."""
    per_product = sales.groupBy("product_id", *group_cols).agg(
        *(F.sum(c).alias(name) for name, c in _AMOUNT_COLUMNS.items())
    )
    return (
        per_product.join(products, "product_id", "left")
        .groupBy(*group_cols, "category")
        .agg(*(money_sum(name).alias(name) for name in _AMOUNT_COLUMNS))
    )


def category_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by margin proxy and include the margin as a share of gross."""
    return (
        _sum_amounts_by_category(sales, products)
        .withColumn("margin_proxy", F.expr("gross - discount - shipping"))
        .withColumn("margin_rate", safe_divide("margin_proxy", "gross"))
        .withColumn(
            "margin_rank", F.dense_rank().over(Window.orderBy(F.desc("margin_proxy")))
        )
    )


def shipping_margin_impact(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return shipping as a share of gross, and margin before and after shipping, by region and category."""
    return _sum_amounts_by_category(
        with_region(sales, stores), products, "store_region"
    ).select(
        "store_region",
        "category",
        "gross",
        "shipping",
        safe_divide("shipping", "gross").alias("shipping_share"),
        F.expr("gross - discount").alias("margin_before_shipping"),
        F.expr("gross - discount - shipping").alias("margin_after_shipping"),
    )


def discount_band(upper_bounds: Sequence[int]) -> Column:
    """Assign each line to a discount rate band. Comparisons avoid division so that the boundaries are exact."""
    gross = F.zeroifnull("order_amount")
    discount = F.zeroifnull("discount_amount")
    band = F.when(
        (gross == 0) | (F.signum(gross) * F.signum(discount) < 0), "unknown"
    ).when(discount == 0, "none")
    for percent in sorted(upper_bounds):
        band = band.when(
            F.abs(discount) * 100 <= F.abs(gross) * percent, f"up_to_{percent}"
        )
    return band.otherwise(f"over_{max(upper_bounds)}")


def discount_impact(
    sales: DataFrame, upper_bounds: Sequence[int] = (5, 10)
) -> DataFrame:
    """Return line count, units and revenue per discount band, compared with undiscounted sales.

    The comparison is descriptive, not causal. ``upper_bounds`` are the inclusive band limits, in percent.
    """
    band_totals = (
        sales.groupBy(discount_band(upper_bounds).alias("band"))
        .agg(line_count(), net_units(), revenue())
        .withColumn("revenue_per_line", safe_divide("revenue", "line_count"))
    )
    baseline = F.max(F.when(F.col("band") == "none", F.col("revenue_per_line"))).over(
        Window.partitionBy()
    )
    return band_totals.withColumn(
        "change_vs_none", safe_divide("revenue_per_line", baseline) - 1
    )
