"""Entry points that run the load jobs on the tables in a data directory.

Each job writes to a new warehouse in shared scratch space and reads its result from there, so the
data directory is never modified. The jobs are therefore dry runs that preview a delivery's effect.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.operators.reshape import union_all
from tillhouse.plans import (
    build,
    delivery,
    dimensions,
    fact,
    layout,
    merge,
    refresh,
    summary,
)
from tillhouse.plans.compaction import run_maintenance, get_storage_stats_by_year
from tillhouse.quality.counts import (
    compute_catalog_totals,
    compute_load_metrics,
    compute_load_totals,
)
from tillhouse.reports.stores import top_stores
from tillhouse.runtime import run_concurrently, materialize, new_scratch_path
from tillhouse.schema import (
    CALENDAR,
    CUSTOMER,
    DATE_FIELDS,
    FACT,
    NUMBER_FIELDS,
    PRODUCT,
    REJECTS,
    STAGING,
    STORE,
    Dimension,
)
from tillhouse.sources.archive import restore_delivery, unpack_archive
from tillhouse.sources.database import open_configured_database
from tillhouse.sources.tables import (
    EXTRACT_FILES,
    EXTRACT_ROWS,
    read_table,
    read_tables,
)
from tillhouse.sources.warehouse import Warehouse


def parse_dayfirst_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three day-first date fields of each raw record."""
    date_columns = [
        dates.parse_dayfirst_date(field.name).alias(field.name) for field in DATE_FIELDS
    ]
    return read_table(spark, data_dir, EXTRACT_ROWS).select("row_id", *date_columns)


def load_dim_loyalty_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidate loyalty dimension. It is not published, since an id may have conflicting attributes."""
    return dimensions.load_programs(
        Warehouse.scratch(spark), read_table(spark, data_dir, STAGING)
    )


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from each customer's latest sale."""
    return _load_dimension(spark, data_dir, CUSTOMER)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension from each product's latest sale."""
    return _load_dimension(spark, data_dir, PRODUCT)


def load_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store dimension from each store's latest sale."""
    return _load_dimension(spark, data_dir, STORE)


def layout_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table in its optimized layout, then look up each key's most and least frequent value."""
    warehouse = Warehouse.scratch(spark)
    layout.publish_fact(warehouse, read_table(spark, data_dir, FACT))
    return layout.profile_lookups(warehouse)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the delivered extracts and return the load metrics."""
    source = restore_delivery(spark, data_dir)
    target = new_scratch_path(spark, "warehouse")
    return compute_load_metrics(
        build.build_warehouse(spark, source, target, quarantine=True)
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the existing fact table by month and store, apply staging, and return the restated groups."""
    warehouse = Warehouse.scratch(spark)
    staging, sales = read_tables(spark, data_dir, STAGING, FACT)
    summary.load_summary(warehouse, sales)
    warehouse.publish()
    restated = summary.refresh_summary(warehouse, staging)
    warehouse.publish()
    return restated


def compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in eight batches, compact it, and return yearly totals with file counts before and after."""
    warehouse = Warehouse.scratch(spark)
    sales = read_table(spark, data_dir, FACT)
    num_batches = 8
    for batch in range(num_batches):
        layout.append_fact(
            warehouse, sales.filter(F.pmod("sales_id", F.lit(num_batches)) == batch)
        )
        warehouse.publish()
    stats_before = materialize(
        get_storage_stats_by_year(warehouse).selectExpr(
            "year", "files AS files_before"
        ),
        "files-before",
    )
    run_maintenance(spark, warehouse.root, file_bytes=128 << 20, keep_for=timedelta())
    comparison = get_storage_stats_by_year(warehouse).join(stats_before, "year")
    return comparison.selectExpr(
        "year",
        "line_count",
        "distinct_ids",
        "revenue",
        "files_before",
        "files AS files_after",
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    dimension_rows = dimensions.load_dimension(
        warehouse, read_table(spark, data_dir, STAGING), dimension
    )
    warehouse.publish()
    return dimension_rows
