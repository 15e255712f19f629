"""Customer, product, store and loyalty dimensions, derived from denormalised sales lines."""

import logging

from pyspark.sql import DataFrame

from tillhouse.functions.text import blank_to_null, normalise_key, is_not_blank
from tillhouse.operators.keys import repeated_keys
from tillhouse.operators.latest import latest_per_key
from tillhouse.schema import LOYALTY, PROGRAM_ID, REQUIRED_IDS, Dimension
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Sort columns that determine the latest sale. Order ids are strings, so O9 sorts after O10.
RECENCY_COLUMNS = ("order_date", "order_id")

# Warehouse metadata key that tells later loads the model was built with case-insensitive ids.
CASE_INSENSITIVE = "case_blind"

PROGRAM_CONFLICTS = "audit_program_conflicts"


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is null, empty or only spaces."""
    return df.filter(is_not_blank(key))


def normalize_dimension_ids(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Normalise the four dimension ids to match the warehouse's model.

    In a case-insensitive warehouse, ids are upper-cased and stripped of trailing spaces, so they
    match as they would in a database that ignores both. Otherwise they are left unchanged.
    """
    if not warehouse.notes.get(CASE_INSENSITIVE):
        return staging
    return staging.withColumns(
        {key: normalise_key(key) for key in (*REQUIRED_IDS, PROGRAM_ID)}
    )


def get_latest_dimension_records(staging: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each id's attributes from its latest sale, with that sale's ``order_date`` and ``order_id``.

    All attributes come from that one row, even if blank. Sales excluded from the fact table are also considered.
    """
    members_df = drop_blank_keys(staging, dimension.key).select(
        *dimension.columns, *RECENCY_COLUMNS
    )
    if PROGRAM_ID in dimension.attributes:
        members_df = members_df.withColumn(PROGRAM_ID, blank_to_null(PROGRAM_ID))
    return latest_per_key(members_df, [dimension.key], RECENCY_COLUMNS)


def load_dimension(
    warehouse: Warehouse, staging: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace the customer, product or store table with the latest values in staging."""
    return warehouse.replace(
        dimension.table,
        get_latest_dimension_records(staging, dimension).drop(*RECENCY_COLUMNS),
    )


def get_distinct_program_terms(staging: DataFrame) -> DataFrame:
    """Return the distinct terms of each loyalty program.

    Terms are not deduplicated by latest sale: conflicting terms for one id are a source data error,
    and all are kept so that the key check detects them.
    """
    return drop_blank_keys(staging, LOYALTY.key).select(*LOYALTY.columns).distinct()


def load_programs(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Replace the loyalty table with the terms in staging, and write ids with conflicting terms to an audit table."""
    programs_df = warehouse.replace(LOYALTY.table, get_distinct_program_terms(staging))
    conflicts_df = warehouse.replace(
        PROGRAM_CONFLICTS, repeated_keys(programs_df, LOYALTY.key)
    )
    if conflict_count := conflicts_df.count():
        audit_path = f"{warehouse.root}/{warehouse.folders(PROGRAM_CONFLICTS)[0]}"
        log.warning(
            "Key conflict: %d loyalty programs have several sets of terms; %s lists them",
            conflict_count,
            audit_path,
        )
    return programs_df
