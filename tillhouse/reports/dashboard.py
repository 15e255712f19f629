"""The KPI summary, and the job that refreshes all dashboard tables together."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import ControlTotalError
from tillhouse.functions.measures import (
    average_order_value,
    line_count,
    money_sum,
    order_count,
    revenue,
    net_units,
)
from tillhouse.operators.reshape import union_all
from tillhouse.reports.loyalty import loyalty_tier_revenue
from tillhouse.reports.margins import shipping_margin_impact
from tillhouse.reports.products import category_brand_contribution
from tillhouse.reports.stores import regional_performance
from tillhouse.reports.trends import revenue_mom, revenue_yoy
from tillhouse.runtime import run_concurrently
from tillhouse.schema import FACT, PRODUCTS, PROGRAMS, STORES
from tillhouse.sources.tables import read_tables
from tillhouse.sources.warehouse import Warehouse

CONTROL_TOTALS = "audit_report_totals"

_SHIPPING_REPORT = "shipping_margin_impact"


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Return a single row with revenue, order count, average order value, units and line count."""
    totals = sales.agg(revenue(), order_count(), net_units(), line_count())
    return totals.select(
        "revenue", "order_count", average_order_value(), "units", "line_count"
    )


def refresh_dashboard(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Overwrite the seven ``report_`` tables at ``target`` from a single snapshot of the warehouse.

    Returns each report's row count and control total, computed from the written table.

    Raises:
        ControlTotalError: If a control total doesn't match the fact table. The previous reports remain published.
    """
    sales, stores, products, programs = read_tables(
        spark, data_dir, FACT, STORES, PRODUCTS, PROGRAMS
    )
    report_builders = {
        "kpi_summary": partial(kpi_summary, sales),
        "regional_performance": partial(regional_performance, sales, stores),
        "category_brand_contribution": partial(
            category_brand_contribution, sales, products
        ),
        "revenue_yoy": partial(revenue_yoy, sales),
        "revenue_mom": partial(revenue_mom, sales),
        "loyalty_tier_revenue": partial(loyalty_tier_revenue, sales, programs),
        _SHIPPING_REPORT: partial(shipping_margin_impact, sales, stores, products),
    }
    dashboard = Warehouse(spark, target)

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, dashboard.replace(f"report_{name}", report_builders[name]())

    fact_totals = sales.agg(revenue(), money_sum("shipping_cost").alias("shipping"))
    expected, *reports = run_concurrently(
        spark,
        [fact_totals.first, *(partial(write_report, name) for name in report_builders)],
    )
    control_totals = dashboard.replace(
        CONTROL_TOTALS, _compute_control_totals(dict(reports))
    )
    for name, _, total in control_totals.collect():
        expected_total = (
            expected.shipping if name == _SHIPPING_REPORT else expected.revenue
        )
        if total != expected_total:
            raise ControlTotalError(
                f"{name} adds up to {total}, but the fact to {expected_total}. Nothing was published."
            )
    dashboard.publish()
    return control_totals


def _compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    amount_overrides = {
        "regional_performance": F.when(F.col("level") == "store", F.col("revenue")),
        _SHIPPING_REPORT: F.col("shipping"),
    }
    return union_all(
        report.select(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            money_sum(amount_overrides.get(name, "revenue")).alias("control_total"),
        )
        for name, report in reports.items()
    )
