"""A summary table by month and store, updated on each delivery without rescanning the fact table.

A companion table tracks each source file's contribution. A redelivered file replaces its previous
contribution, which makes a refresh both incremental and idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_month_start
from tillhouse.functions.measures import line_count, money_sum, revenue
from tillhouse.plans.fact import build_fact_lines
from tillhouse.plans.merge import get_delivered_files
from tillhouse.runtime import materialize
from tillhouse.schema import MONEY_TOTAL
from tillhouse.sources.warehouse import Warehouse

SUMMARY = "dw_monthly_summary"
CONTRIBUTIONS = "dw_monthly_contributions"

_GROUP_KEYS = ["month_start", "store_id"]


def _aggregate_contributions(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        date_key_to_month_start().alias("month_start"), "store_id", "source_file"
    ).agg(line_count(), revenue())


def _totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_GROUP_KEYS).agg(
        F.sum("line_count").alias("line_count"), money_sum("revenue").alias("revenue")
    )


def load_summary(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Overwrite the summary with the line count and revenue of ``sales`` per month and store."""
    return warehouse.replace(
        SUMMARY,
        _totals(warehouse.replace(CONTRIBUTIONS, _aggregate_contributions(sales))),
    )


def refresh_summary(
    warehouse: Warehouse, staging: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Apply a delivery to the summary table and return the changed groups with their old and new values.

    Previous contributions from ``files`` are reversed. ``files`` defaults to ``get_delivered_files(staging)``.
    """
    summary = warehouse.read(SUMMARY)
    contributions = warehouse.read(CONTRIBUTIONS)
    files = get_delivered_files(staging) if files is None else files
    new_contributions = materialize(
        _aggregate_contributions(build_fact_lines(staging)), "contributions"
    )
    reversals = contributions.join(files, "source_file", "left_semi").withColumns(
        {"line_count": -F.col("line_count"), "revenue": -F.col("revenue")}
    )
    deltas = _totals(new_contributions.unionByName(reversals)).filter(
        "line_count != 0 OR revenue != 0"
    )
    old_totals = summary.selectExpr(
        *_GROUP_KEYS, "line_count AS old_lines", "revenue AS old_revenue"
    )
    restated = deltas.join(old_totals, _GROUP_KEYS, "left").selectExpr(
        *_GROUP_KEYS,
        "zeroifnull(old_lines) AS lines_before",
        "zeroifnull(old_lines) + line_count AS lines_after",
        f"CAST(zeroifnull(old_revenue) AS {MONEY_TOTAL}) AS revenue_before",
        f"CAST(zeroifnull(old_revenue) + revenue AS {MONEY_TOTAL}) AS revenue_after",
    )
    restated = materialize(restated, "restated")

    new_totals = restated.filter("lines_after > 0").selectExpr(
        *_GROUP_KEYS, "lines_after AS line_count", "revenue_after AS revenue"
    )
    warehouse.replace(
        SUMMARY,
        summary.join(restated, _GROUP_KEYS, "left_anti").unionByName(new_totals),
    )
    warehouse.replace(
        CONTRIBUTIONS,
        new_contributions.unionByName(
            contributions.join(files, "source_file", "left_anti")
        ),
    )
    return restated
