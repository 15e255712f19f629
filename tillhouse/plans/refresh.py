"""Full refresh of the star schema from a staging table, with key validation before publishing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import IncompleteStagingError
from tillhouse.plans.adopt import STANDING_TABLES
from tillhouse.plans.build import (
    load_dimensions,
    publish_if_keys_valid,
    require_no_key_violations,
)
from tillhouse.plans.dimensions import normalize_dimension_ids
from tillhouse.plans.fact import load_fact
from tillhouse.quality.counts import count_warehouse_rows
from tillhouse.quality.keys import PRIMARY_KEY
from tillhouse.runtime import run_concurrently
from tillhouse.schema import FACT, KEY_VIOLATIONS, STAGING
from tillhouse.sources.warehouse import Warehouse


def refresh_from_staging(
    warehouse: Warehouse, *, allow_loss: bool = False
) -> DataFrame:
    """Run ``refresh_with_validation`` on the warehouse's own staging table, without reading any extracts.

    Raises:
        IncompleteStagingError: If the fact table has a source file that is missing from staging (e.g. after
            adopting tables) and ``allow_loss`` is not set. Raised before anything is modified.
        KeyCheckError: If the rebuilt tables failed key validation and were not published.
    """
    staging = warehouse.read(STAGING)
    if FACT in warehouse and not allow_loss:
        fact_files, staged_files = (
            df.select("source_file").distinct()
            for df in (warehouse.read(FACT), staging)
        )
        missing_count, example_file = (
            fact_files.join(staged_files, "source_file", "left_anti")
            .agg(F.count("*"), F.min("source_file"))
            .first()
        )
        if missing_count:
            raise IncompleteStagingError(
                f"A refresh would drop the sales of {missing_count} unstaged files, such as {example_file}."
            )
    metrics = refresh_with_validation(warehouse, staging)
    require_no_key_violations(warehouse)
    return metrics


def refresh_with_validation(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Rebuild the star schema from ``staging`` and publish all tables, or none if a key check fails.

    Returns one row for the fact table and each dimension except the calendar, with the previous, candidate
    and final row counts, the number of duplicate keys in the candidate table, and whether it was published.
    """
    counts_before = count_warehouse_rows(warehouse, STANDING_TABLES, "rows_before")
    staging = normalize_dimension_ids(warehouse, staging)
    run_concurrently(
        warehouse.spark,
        [
            partial(loader, warehouse, staging)
            for loader in (load_fact, load_dimensions)
        ],
    )
    candidate_counts = count_warehouse_rows(
        warehouse, STANDING_TABLES, "candidate_rows"
    )
    published = publish_if_keys_valid(warehouse)
    counts_after = count_warehouse_rows(
        Warehouse(warehouse.spark, warehouse.root), STANDING_TABLES, "rows_after"
    )

    duplicate_counts = (
        warehouse.read(KEY_VIOLATIONS)
        .filter(F.col("rule") == PRIMARY_KEY)
        .groupBy("table_name")
        .count()
    )
    metrics = (
        counts_before.join(candidate_counts, "table_name")
        .join(counts_after, "table_name")
        .join(duplicate_counts, "table_name", "left")
    )
    return metrics.select(
        "table_name",
        "rows_before",
        "candidate_rows",
        F.zeroifnull("count").alias("repeated_keys"),
        F.lit(published).alias("published"),
        "rows_after",
    )
