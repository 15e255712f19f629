"""Append streamed sales to the fact table, deferring rows with late-arriving dimensions."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import date_key_to_date
from tillhouse.functions.measures import line_count, revenue
from tillhouse.functions.text import blank_to_null
from tillhouse.operators.keys import flag_orphans
from tillhouse.operators.numbering import assign_ids
from tillhouse.operators.reshape import union_all
from tillhouse.plans.calendar import span_calendar
from tillhouse.plans.dimensions import (
    get_latest_dimension_records,
    normalize_dimension_ids,
)
from tillhouse.plans.fact import build_fact_lines, has_fact_keys
from tillhouse.plans.layout import append_fact, get_next_sales_id
from tillhouse.runtime import run_concurrently
from tillhouse.schema import (
    CALENDAR,
    DIMENSIONS,
    FACT,
    PROGRAM_ID,
    STAGING_COLUMNS,
    Dimension,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream

PENDING = "stg_parked"
DROPPED = "stg_dropped"

DimensionTables = Mapping[str, DataFrame]


def append_sales(
    sales: DataFrame,
    read_dimensions: Callable[[], DimensionTables],
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that applies ``route_sales`` to each micro-batch of staging rows.

    ``read_dimensions`` returns the four dimension tables keyed by name. It is called for each
    micro-batch to pick up newly added dimension members.
    """
    return start_stream(
        sales,
        target,
        "fact",
        lambda wh, batch: route_sales(wh, batch, read_dimensions()),
        every,
    )


def route_sales(
    warehouse: Warehouse, staging_df: DataFrame, dimensions: DimensionTables
) -> None:
    """Append each staging row to the dropped, pending or fact table.

    Rows missing a date, store, customer or product go to the dropped table. Rows with an id not found
    in its dimension go to the pending table. All others are appended to the fact table with a new
    ``sales_id``, and the calendar table, if present, is extended to cover their dates.
    """
    dims_by_key = {
        dimension.key: dimensions[dimension.table] for dimension in DIMENSIONS
    }
    keyed = normalize_dimension_ids(warehouse, staging_df).withColumn(
        PROGRAM_ID, blank_to_null(PROGRAM_ID)
    )
    side_table = F.when(~has_fact_keys(), DROPPED).when(F.col("is_early"), PENDING)
    # Staging rows have no id, so use a hash as the salt that spreads skewed keys across all tasks.
    keyed = keyed.withColumn(
        "line",
        F.xxhash64(F.spark_partition_id(), "order_id", "product_id", "total_amount"),
    )
    routed = flag_orphans(keyed, dims_by_key, "is_early", spread_by="line").withColumn(
        "table", side_table
    )

    side_output = routed.filter("table IS NOT NULL").select(*STAGING_COLUMNS, "table")
    warehouse.append_routed(
        side_output, "table", {PENDING: STAGING_COLUMNS, DROPPED: STAGING_COLUMNS}
    )
    sales, ids = assign_ids(
        build_fact_lines(routed.filter("table IS NULL")),
        "sales_id",
        get_next_sales_id(warehouse),
    )
    append_fact(warehouse, sales, ids)
    if CALENDAR in warehouse:
        span_calendar(warehouse, sales.select(date_key_to_date().alias("order_date")))


def insert_inferred_members(warehouse: Warehouse) -> DimensionTables:
    """Insert missing dimension members, inferring their attributes from the pending rows.

    Existing members are unchanged. Returns the updated dimension tables.
    """
    pending = warehouse.read(PENDING)

    def insert_missing_members(dimension: Dimension) -> None:
        members = get_latest_dimension_records(pending, dimension).select(
            *dimension.columns
        )
        warehouse.append(
            dimension.table,
            members.join(warehouse.read(dimension.table), dimension.key, "left_anti"),
        )

    run_concurrently(
        warehouse.spark,
        [partial(insert_missing_members, dimension) for dimension in DIMENSIONS],
    )
    return {
        dimension.table: warehouse.read(dimension.table) for dimension in DIMENSIONS
    }


def reprocess_pending_sales(warehouse: Warehouse, dimensions: DimensionTables) -> None:
    """Move pending rows whose dimension members now exist to the fact table, leaving the rest pending."""
    pending = warehouse.read(PENDING)
    warehouse.drop(PENDING)
    route_sales(warehouse, pending, dimensions)


def compute_routing_totals(warehouse: Warehouse) -> DataFrame:
    """Return line count and revenue per source file and ``outcome`` (``loaded``, ``parked`` or ``dropped``)."""
    lines = union_all(
        warehouse.read(table).select(
            "source_file", F.lit(outcome).alias("outcome"), "total_amount"
        )
        for outcome, table in {
            "loaded": FACT,
            "parked": PENDING,
            "dropped": DROPPED,
        }.items()
    )
    return lines.groupBy("source_file", "outcome").agg(line_count(), revenue())
