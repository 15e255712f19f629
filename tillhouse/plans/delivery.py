"""Incremental load: merge one delivery into every model table in a single release."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.adopt import adopt_calendar
from tillhouse.plans.calendar import span_calendar
from tillhouse.plans.dimensions import normalize_dimension_ids
from tillhouse.plans.layout import get_last_sales
from tillhouse.plans.merge import merge_dimension, merge_fact, detach_matching_files
from tillhouse.plans.staging import append_extracts
from tillhouse.plans.summary import SUMMARY, refresh_summary
from tillhouse.quality.counts import count_warehouse_rows
from tillhouse.quality.keys import MODEL_TABLES
from tillhouse.runtime import run_concurrently, materialize, scratch_scope
from tillhouse.schema import CALENDAR, DIMENSIONS, FACT, FILE_LOG, REJECTS, STAGING
from tillhouse.sources.discovery import DropFolders, find_extracts
from tillhouse.sources.headers import check_headers
from tillhouse.sources.warehouse import Warehouse


def merge_extracts(
    spark: SparkSession, source: DropFolders, target: str, *, quarantine: bool = False
) -> DataFrame:
    """Merge the extracts in the drop folders into the staging, rejects and model tables at ``target``.

    Each file replaces all records previously loaded under the same file name. Other records are
    retained, so staging remains complete. A file that fails header validation replaces nothing.
    """
    warehouse = Warehouse(spark, target)
    with scratch_scope(spark):
        header_checks_df = materialize(
            check_headers(find_extracts(spark, source)), "headers"
        )
        files = materialize(
            header_checks_df.filter("is_valid")
            .selectExpr("file_name AS source_file")
            .distinct(),
            "files",
        )
        _delete_staged_rows(warehouse, files)
        return merge_delivery(
            warehouse, append_extracts(warehouse, header_checks_df, quarantine), files
        )


def _delete_staged_rows(warehouse: Warehouse, files: DataFrame) -> None:
    """Delete rows previously loaded under these file names. Skip the staging scan if the file log has no match."""
    for table_name, keys_df in {
        FILE_LOG: files.toDF("file_name"),
        STAGING: files,
        REJECTS: files,
    }.items():
        if table_name in warehouse:
            if (
                retained_df := detach_matching_files(warehouse, table_name, keys_df)
            ) is not None:
                warehouse.append(table_name, retained_df)
            elif table_name == FILE_LOG:
                return


def merge_delivery(
    warehouse: Warehouse, staging: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Extend the calendar, upsert the dimensions, merge the fact table and publish them together.

    Every id in a new fact row gets its dimension row in the same release, so no key check is needed.
    Here loyalty terms come from the latest sale, like all other attributes. An existing monthly summary
    is also refreshed. ``files`` lists the delivery's source files, in case some have no staged rows.
    Returns each model table's ``rows_before`` and ``rows_after``.
    """
    if CALENDAR not in warehouse:
        adopt_calendar(warehouse, warehouse.read(FACT))
    staging = normalize_dimension_ids(warehouse, staging)
    counts_before_df = count_warehouse_rows(warehouse, MODEL_TABLES, "rows_before")

    steps = [
        partial(
            merge_dimension, sales=get_last_sales(warehouse, dim.key), dimension=dim
        )
        for dim in DIMENSIONS
    ]
    steps += [partial(merge_fact, files=files), span_calendar]
    if SUMMARY in warehouse:
        steps.append(partial(refresh_summary, files=files))
    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark, [partial(step, warehouse, staging) for step in steps]
        )
    warehouse.publish()
    return counts_before_df.join(
        count_warehouse_rows(warehouse, MODEL_TABLES, "rows_after"), "table_name"
    )
