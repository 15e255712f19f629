"""Approximate aggregations using fixed-size sketches, for queries whose exact results need a large shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_month_start, key_year
from tillhouse.functions.measures import line_count, revenue
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import union_all
from tillhouse.reports.view import with_region
from tillhouse.runtime import materialize
from tillhouse.schema import REQUIRED_IDS

MONTHLY_SKETCHES = "dw_monthly_sketches"

# 2^14 registers: 8 KB per sketch, with a standard error below 1%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Doubles preserve cent precision for amounts below this limit.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13
# Track at least this many keys to keep the count error under 0.03% of the total line count.
_MAX_TRACKED_KEYS = 10_000


def build_monthly_sketches(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the line count and HyperLogLog sketches of customers and orders per month and region."""
    # Hash ids first because the sketch would skip the empty string, which is a valid id.
    sketch_aggs = (
        F.hll_sketch_agg(F.when(F.isnotnull(key), F.xxhash64(key)), _HLL_BITS).alias(
            name
        )
        for name, key in {"customers": "customer_id", "orders": "order_id"}.items()
    )
    by_month_region = with_region(sales, stores).groupBy(
        date_key_to_month_start().alias("month_start"), "store_region"
    )
    return by_month_region.agg(line_count(), *sketch_aggs)


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per year and region, with subtotals, from ``build_monthly_sketches``."""
    with_year = sketches.withColumn("year", F.year("month_start"))
    grouping_sets = {
        "year_region": ["year", "store_region"],
        "year": ["year"],
        "region": ["store_region"],
        "total": [],
    }
    counts = union_all(
        with_year.groupBy(*group_cols).agg(
            F.lit(level).alias("level"),
            F.zeroifnull(F.sum("line_count")).alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
        for level, group_cols in grouping_sets.items()
    )
    return counts.select(
        "level",
        "year",
        "store_region",
        "line_count",
        "approx_customers",
        "approx_orders",
    )


def order_value_quantiles(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order value per year and region. Each estimate is an actual order value."""
    orders = (
        with_region(sales.filter("order_id IS NOT NULL"), stores)
        .groupBy(key_year().alias("year"), "store_region", "order_id")
        .agg(revenue().alias("value"))
        .select(F.struct("year", "store_region").alias("group"), "value")
    )
    estimates = orders.groupBy("group").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(
            "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    estimates = materialize(estimates, "quantiles")
    if not estimates.filter(
        F.exists("quantiles", lambda value: F.abs(value) >= _MAX_EXACT_DOUBLE_AMOUNT)
    ).isEmpty():
        estimates = _find_nearest_order_values(orders, estimates)
    quantile_cols = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return estimates.select("group.*", "order_count", *quantile_cols)


def _find_nearest_order_values(orders: DataFrame, estimates: DataFrame) -> DataFrame:
    """Replace each estimate with the nearest order value, as the sketch's doubles lose precision on very large amounts."""
    nearest_values = (
        F.min_by("value", F.abs(F.col("value") - F.col("quantiles")[i]))
        for i in range(len(_QUANTILES))
    )
    candidates = lookup_join(orders, estimates, "group").groupBy("group", "order_count")
    return candidates.agg(F.array_sort(F.array(*nearest_values)).alias("quantiles"))


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the stores, customers and products on at least ``min_share`` of sales lines, in a single scan.

    The threshold is 90% of ``min_share`` so that sketch error can't cause false negatives.
    """
    threshold = 0.9 * min_share
    k = math.ceil(1 / (0.8 * min_share))
    max_items_tracked = max(_MAX_TRACKED_KEYS, 80 * k)
    top_keys = sales.selectExpr(
        "count(*) AS lines",
        *(
            f"approx_top_k({key}, {k}, {max_items_tracked}) AS {key}"
            for key in REQUIRED_IDS
        ),
    )
    return (
        top_keys.unpivot("lines", list(REQUIRED_IDS), "key_column", "top")
        .select(
            "lines", "key_column", F.inline("top").alias("key_value", "approx_lines")
        )
        .filter(F.col("approx_lines") >= F.col("lines") * threshold)
        .drop("lines")
    )
