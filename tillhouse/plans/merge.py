"""Merging a delivery into standing tables instead of rebuilding them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.operators.lookup import flag_matches
from tillhouse.operators.numbering import assign_ids
from tillhouse.plans.dimensions import get_latest_dimension_records
from tillhouse.plans.fact import build_fact_lines
from tillhouse.plans.layout import (
    append_prepartitioned,
    append_fact,
    get_last_sales,
    get_next_sales_id,
    get_partition_expr,
)
from tillhouse.runtime import materialize
from tillhouse.schema import FACT, Dimension
from tillhouse.sources.warehouse import Warehouse, list_data_files

APPLIED_ACTIONS = ("inserted", "updated")


def get_delivered_files(staging: DataFrame) -> DataFrame:
    """The distinct ``source_file`` names of a delivery, stored so that their size is known."""
    return materialize(staging.select("source_file").distinct(), "delivered-files")


def detach_matching_files(
    warehouse: Warehouse, name: str, keys: DataFrame, among: DataFrame | None = None
) -> DataFrame | None:
    """Take the data files that hold rows with these keys out of a table; return their other rows, to be appended.

    ``keys`` has one column of distinct values, named as in the table. ``among`` narrows the search to
    some of the table's rows. Returns None if there is no such data file.
    """
    if not warehouse.folders(name):
        return None
    (column,) = keys.columns
    holding = list_data_files(
        warehouse.read(name) if among is None else among, column
    ).join(keys, column, "left_semi")
    stale = [file for (file,) in holding.select("file").distinct().collect()]
    if not stale:
        return None
    rows = warehouse.take_files(name, stale)
    return (
        flag_matches(rows, keys, column, "is_resent")
        .filter("NOT is_resent")
        .select(*rows.columns)
    )


def merge_fact(
    warehouse: Warehouse, staging: DataFrame, files: DataFrame | None = None
) -> int:
    """Add a delivery's sales to the fact, replacing the rows of every file that it sends again.

    Only the periods of such files are searched, and only the data files that hold their rows are
    rewritten. ``files`` defaults to the ``delivered_files``. Applying a delivery twice changes nothing
    but its ids. Returns the first new ``sales_id``; all kept rows have smaller ones.
    """
    files = get_delivered_files(staging) if files is None else files
    resent = get_last_sales(warehouse, "source_file").join(
        files, "source_file", "left_semi"
    )
    if periods := [
        period
        for (period,) in resent.select(get_partition_expr(warehouse))
        .distinct()
        .collect()
    ]:
        among = warehouse.read(FACT).filter(
            F.col(warehouse.partition_column(FACT)).isin(periods)
        )
        if (kept := detach_matching_files(warehouse, FACT, files, among)) is not None:
            append_prepartitioned(warehouse, kept)
    first_id = get_next_sales_id(warehouse)
    append_fact(warehouse, *assign_ids(build_fact_lines(staging), "sales_id", first_id))
    return first_id


def classify_dimension_changes(
    standing: DataFrame, staging: DataFrame, sales: DataFrame, dimension: Dimension
) -> DataFrame:
    """What a delivery says about each of its ids, and what to do about it.

    Returns the delivery's latest values with ``changed_columns`` and an ``action``: "inserted" for a
    new id, "unchanged", "stale" if ``sales`` already has a later sale of the id than the delivery's
    latest, or else "updated". The stale rule keeps late rows from overwriting newer values.
    """
    key = dimension.key
    before = standing.select(key, F.struct(*dimension.attributes).alias("before"))
    last_sales = sales.groupBy(key).agg(F.max("date_key").alias("last_sale"))
    compared = (
        get_latest_dimension_records(staging, dimension)
        .join(before, key, "left")
        .join(last_sales, key, "left")
    )

    differing = ", ".join(
        f"if({name} <=> before.{name}, NULL, '{name}')" for name in dimension.attributes
    )
    compared = compared.withColumn(
        "changed_columns",
        F.expr(f"if(before IS NULL, NULL, concat_ws(',', {differing}))"),
    )
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("changed_columns") == "", "unchanged")
        .when(F.zeroifnull(date_key("order_date")) < F.col("last_sale"), "stale")
        .otherwise("updated")
    )
    return compared.select(
        *dimension.columns, "changed_columns", action.alias("action")
    )


def merge_dimension(
    warehouse: Warehouse, staging: DataFrame, sales: DataFrame, dimension: Dimension
) -> DataFrame:
    """Insert and update a delivery's members in a stored dimension, rewriting only their files.

    ``sales`` is the fact before the delivery, or its ``last_sales``. Returns the ``member_changes`` that were applied.
    """
    standing = warehouse.read(dimension.table)
    changes = materialize(
        classify_dimension_changes(standing, staging, sales, dimension),
        f"{dimension.name}-changes",
    )
    applied = changes.filter(F.col("action").isin(*APPLIED_ACTIONS)).select(
        *dimension.columns
    )
    kept = detach_matching_files(
        warehouse, dimension.table, applied.select(dimension.key)
    )
    warehouse.append(
        dimension.table, applied if kept is None else kept.unionByName(applied)
    )
    return changes
