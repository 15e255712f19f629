"""Full load: build the staging, calendar, dimension and fact tables from extracts, then validate and publish."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import KeyCheckError
from tillhouse.plans.calendar import load_calendar
from tillhouse.plans.dimensions import (
    CASE_INSENSITIVE,
    load_dimension,
    load_programs,
    normalize_dimension_ids,
)
from tillhouse.plans.fact import load_fact
from tillhouse.plans.layout import set_partition_period
from tillhouse.plans.staging import stage_extracts
from tillhouse.plans.summary import SUMMARY, load_summary
from tillhouse.quality.keys import MODEL_TABLES, warehouse_key_violations
from tillhouse.runtime import run_concurrently, scratch_scope
from tillhouse.schema import (
    CALENDAR,
    CUSTOMER,
    FACT,
    KEY_VIOLATIONS,
    PRODUCT,
    STAGING,
    STORE,
)
from tillhouse.sources.discovery import DropFolders, find_extracts
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("staging", "dimensions", "fact")


def build_warehouse(
    spark: SparkSession,
    source: DropFolders,
    target: str,
    *,
    quarantine: bool = False,
    case_blind: bool = False,
    period: str | None = None,
    stop_after: str | None = None,
) -> Warehouse:
    """Rebuild the warehouse at ``target`` from the extracts in the drop folders.

    Readers see the previous tables until all new ones are written and pass the key checks. Each
    completed step is checkpointed, so an interrupted load resumes from there when rerun, provided
    that neither the files nor the warehouse have changed in between.

    Args:
        quarantine: Quarantine invalid files and records instead of failing on them.
        case_blind: Ignore case and trailing spaces when matching ids in the model.
        period: The fact table's partition column, "sale_year" or "sale_month". Defaults to the warehouse's setting.
        stop_after: One of ``STEPS``, after which to stop without publishing.

    Raises:
        TillhouseError: If there are no extracts or no order dates, if a key check fails or, without
            quarantine, on an invalid header or record.
    """
    if stop_after not in (None, *STEPS):
        raise ValueError(f"stop_after must be one of {STEPS}; got {stop_after!r}.")
    warehouse = Warehouse(spark, target)
    warehouse.notes[CASE_INSENSITIVE] = case_blind
    if period:
        set_partition_period(warehouse, period)

    def read_staging() -> DataFrame:
        return normalize_dimension_ids(warehouse, warehouse.read(STAGING))

    with scratch_scope(spark):
        extracts_df = find_extracts(spark, source)
        fingerprint = extracts_df.selectExpr(
            "hex(bit_xor(xxhash64(path, size_bytes, modified_ns)))"
        ).first()[0]
        loaders = {
            "staging": lambda: stage_extracts(warehouse, extracts_df, quarantine),
            "dimensions": lambda: load_dimensions(warehouse, read_staging()),
            "fact": lambda: load_fact(
                warehouse, read_staging(), warehouse.read(CALENDAR)
            ),
        }
        for step in STEPS:
            draft_name = (
                f"{fingerprint}-{quarantine:d}{case_blind:d}{period or ''}-{step}"
            )
            if warehouse.resume_draft(draft_name):
                log.info("Taking over %s from a load that stopped", step)
            else:
                log.info("Building %s", step)
                loaders[step]()
                warehouse.save_draft(draft_name)
            if step == stop_after:
                return warehouse
    if not publish_if_keys_valid(warehouse):
        require_no_key_violations(warehouse)
    return warehouse


def load_dimensions(warehouse: Warehouse, staging: DataFrame) -> None:
    """Replace all five dimensions. Each reads different staging columns, so they load concurrently."""
    loaders = [
        partial(load_dimension, dimension=dimension)
        for dimension in (CUSTOMER, PRODUCT, STORE)
    ]
    run_concurrently(
        warehouse.spark,
        [
            partial(loader, warehouse, staging)
            for loader in (load_calendar, load_programs, *loaders)
        ],
    )


def publish_if_keys_valid(warehouse: Warehouse) -> bool:
    """Check the six primary and six foreign keys, and publish the new model only if all are valid.

    Key violations, and staging if it was rewritten, are always published so that failures can be
    investigated. An existing monthly summary is rebuilt with the model. Returns whether the
    model was replaced.
    """
    keys_valid = warehouse.replace(
        KEY_VIOLATIONS, warehouse_key_violations(warehouse)
    ).isEmpty()
    if not keys_valid:
        warehouse.revert(MODEL_TABLES)
    elif SUMMARY in warehouse:
        load_summary(warehouse, warehouse.read(FACT))
    warehouse.publish()
    return keys_valid


def require_no_key_violations(warehouse: Warehouse) -> None:
    """Raise ``KeyCheckError`` describing the first violation if the last key check found any."""
    violation = (
        warehouse.read(KEY_VIOLATIONS)
        .orderBy("table_name", "key_column", "key_value")
        .first()
    )
    if violation is not None:
        raise KeyCheckError(
            f"The {violation.rule} {violation.table_name}.{violation.key_column} fails for {violation.key_value!r} on "
            f"{violation.row_count} rows. The model is unchanged; {KEY_VIOLATIONS} lists all offending keys."
        )
