"""Query plan and file layout properties that determine performance at scale."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillhouse.plans import layout
from tillhouse.plans.layout import find_sales, read_sales_between, write_fact
from tillhouse.reports import queries
from tillhouse.schema import FACT
from tillhouse.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_prunes_unused_columns(spark, sample_data, plan):
    plan_text = plan(queries.revenue_mom(spark, sample_data))
    assert "ReadSchema: struct<date_key:int,total_amount:decimal(18,2)>" in plan_text


def test_small_dimensions_are_joined_without_a_shuffle(spark, sample_data, plan):
    assert "hashpartitioning" not in plan(queries.sales_view(spark, sample_data))


@pytest.mark.usefixtures("without_broadcasts")
def test_view_filters_are_pushed_down_through_salted_joins(spark, sample_data, plan):
    plan_text = plan(queries.sales_view(spark, sample_data).filter("order_id = 'O7'"))
    assert "_salt" in plan_text and "EqualTo(order_id,O7)" in plan_text


@pytest.mark.parametrize(
    "report",
    [
        queries.category_brand_contribution,
        queries.daily_revenue_anomalies,
        queries.discount_impact,
        queries.same_store_growth,
        queries.sales_at_price_in_force,
        queries.year_to_date_comparison,
    ],
)
def test_reports_avoid_cross_and_nested_loop_joins(spark, sample_data, plan, report):
    plan_text = plan(report(spark, sample_data))
    assert "CartesianProduct" not in plan_text and "NestedLoop" not in plan_text


def test_fact_layout_enables_partition_pruning_and_data_skipping(
    spark, sample_data, warehouse, monkeypatch, plan
):
    sales = read_table(spark, sample_data, FACT).filter(
        "date_key BETWEEN 20231201 AND 20240131"
    )
    monkeypatch.setattr(layout, "_ROWS_PER_FILE", sales.count() // 24)
    write_fact(warehouse, sales)
    sale = sales.filter("date_key > 20240000 AND store_id != 'S1'").first()

    date_lookup_plan = plan(find_sales(warehouse, "date_key", sale.date_key))
    assert (
        "= 2024)]" in date_lookup_plan.partition("PartitionFilters:")[2].splitlines()[0]
    )
    january_sales = read_sales_between(warehouse, 20240101, 20240131)
    assert (
        ">= 2024)"
        in plan(january_sales).partition("PartitionFilters:")[2].splitlines()[0]
    )
    assert january_sales.count() == sales.filter("date_key > 20240000").count()
    assert f"EqualTo(customer_id,{sale.customer_id})" in plan(
        find_sales(warehouse, "customer_id", sale.customer_id)
    )

    files = [
        pq.ParquetFile(path).read()
        for path in Path(warehouse.root.removeprefix("file:")).rglob("part-*")
    ]
    store_ids_per_file = [file["store_id"].to_pylist() for file in files]
    assert (
        0
        < sum(min(ids) <= sale.store_id <= max(ids) for ids in store_ids_per_file)
        <= len(files) / 4
    )
    assert all(
        file["product_id"].to_pylist() == sorted(file["product_id"].to_pylist())
        for file in files
    )
