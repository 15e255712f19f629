"""Physical layout of the fact table, optimized for data skipping on date, store, customer and product.

Parquet has no indexes, so each lookup key is pruned at a different level of the layout:

- date: the table is partitioned by year (or by month, if configured), and files cover a narrow range of months;
- store: within a month, files cover a narrow range of stores, few enough for dictionary filtering;
- customer: within a store, files cover a range of customers, and row groups carry Bloom filters;
- product: rows are sorted by product within a file, so row groups and pages cover narrow ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.functions.dates import key_year, key_year_month
from tillhouse.functions.measures import line_count, revenue
from tillhouse.operators.reshape import unpivot_keys, union_all
from tillhouse.schema import FACT, FACT_COLUMNS, PROGRAM_ID, REQUIRED_IDS
from tillhouse.sources.retention import remove_superseded
from tillhouse.sources.warehouse import Warehouse

LOOKUP_KEYS = ("date_key", *REQUIRED_IDS)
PARTITION_PERIODS = {"sale_year": key_year, "sale_month": key_year_month}

# Lookup table used by merges: the latest sale date per id, and per source file and partition.
LAST_SALES = "dw_last_sales"

# A full file is about 100 MB. Small loads are split across cores as long as each task gets the minimum row count.
_ROWS_PER_FILE = 5_000_000
_MIN_ROWS_PER_TASK = 10_000

_LAST_SALES_ID = "last_sales_id"
_PARTITION_PERIOD_KEY = "fact_period"
_SORT_COLUMNS = ("product_id", "date_key")
_WRITE_OPTIONS = {
    # Row groups of this size hold few enough ids for Parquet's 1 MB Bloom filters to stay selective.
    "parquet.block.size": str(32 << 20),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.enabled#product_id": "true",
}


def set_partition_period(warehouse: Warehouse, period: str) -> None:
    """Set the partition column for newly created fact tables. The default is "sale_year".

    "sale_month" becomes worthwhile at about two billion rows.
    """
    if period not in PARTITION_PERIODS:
        raise ConfigurationError(
            f"The period must be one of {', '.join(PARTITION_PERIODS)}; got {period!r}."
        )
    warehouse.notes[_PARTITION_PERIOD_KEY] = period


def write_fact(
    warehouse: Warehouse, sales: DataFrame, ids: range | None = None
) -> DataFrame:
    """Overwrite the fact table with ``sales``. See ``append_fact`` for ``ids``."""
    warehouse.drop(FACT)
    warehouse.drop(LAST_SALES)
    warehouse.notes.pop(_LAST_SALES_ID, None)
    append_fact(warehouse, sales, ids)
    return read_fact(warehouse)


def publish_fact(warehouse: Warehouse, sales: DataFrame) -> None:
    """Overwrite and publish the fact table, then clean up eligible old versions with ``remove_superseded``."""
    write_fact(warehouse, sales)
    warehouse.publish()
    remove_superseded(warehouse.spark, warehouse.root)


def append_fact(
    warehouse: Warehouse, sales: DataFrame, ids: range | None = None
) -> None:
    """Append materialized rows to the fact table in its existing layout. Passing their ``ids`` avoids an extra scan."""
    row_count, max_id = (
        sales.select(F.count("*"), F.max("sales_id")).first()
        if ids is None
        else (len(ids), ids.stop - 1)
    )
    min_partitions = min(
        row_count // _MIN_ROWS_PER_TASK, warehouse.spark.sparkContext.defaultParallelism
    )
    append_prepartitioned(
        warehouse,
        repartition_by_range(
            sales, max(row_count // _ROWS_PER_FILE + 1, min_partitions)
        ),
    )
    warehouse.notes[_LAST_SALES_ID] = max(
        max_id or 0, warehouse.notes.get(_LAST_SALES_ID, 0)
    )
    if LAST_SALES in warehouse:
        _record_last_sales(warehouse, sales)


def repartition_by_range(sales: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition sales by month, store and customer."""
    # The unique sales_id is the last range key, so a skewed month, store or customer is split across tasks.
    return sales.repartitionByRange(
        num_partitions, key_year_month(), "store_id", "customer_id", "sales_id"
    )


def append_prepartitioned(warehouse: Warehouse, sales: DataFrame) -> None:
    """Append rows that are already range-partitioned, without a shuffle."""
    partition_col = (
        warehouse.partition_column(FACT)
        if FACT in warehouse
        else warehouse.notes.get(_PARTITION_PERIOD_KEY, "sale_year")
    )
    fact_rows = sales.select(
        *FACT_COLUMNS, PARTITION_PERIODS[partition_col]().alias(partition_col)
    )
    warehouse.append(
        FACT,
        fact_rows.sortWithinPartitions(partition_col, *_SORT_COLUMNS),
        partition_col,
        _WRITE_OPTIONS,
    )


def get_last_sales(warehouse: Warehouse, key: str) -> DataFrame:
    """Return the latest ``date_key`` per load for each value of ``key``, an id column or ``source_file``.

    Source files have one row per partition. The first call after a full load scans the fact table
    once; appends then maintain the result incrementally, so it still includes replaced sales.
    """
    if LAST_SALES not in warehouse:
        _record_last_sales(warehouse, read_fact(warehouse))
    return (
        warehouse.read(LAST_SALES)
        .filter(F.col("key_column") == key)
        .selectExpr(f"key_value AS {key}", "date_key")
    )


def _record_last_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    unpivoted = sales.unpivot(
        ["date_key"],
        [*REQUIRED_IDS, PROGRAM_ID, "source_file"],
        "key_column",
        "key_value",
    )
    period = F.when(
        F.col("key_column") == "source_file", get_partition_expr(warehouse)
    ).alias("period")
    last_sales = unpivoted.groupBy("key_column", "key_value", period).agg(
        F.max("date_key").alias("date_key")
    )
    warehouse.append(
        LAST_SALES,
        last_sales.select("key_value", "date_key", "key_column"),
        "key_column",
    )


def get_partition_expr(warehouse: Warehouse) -> Column:
    """Return the expression that derives the fact table's partition value from ``date_key``."""
    return PARTITION_PERIODS[warehouse.partition_column(FACT)]()


def get_next_sales_id(warehouse: Warehouse) -> int:
    """Return the next ``sales_id`` from the stored high-water mark, without scanning the fact table."""
    return warehouse.notes.get(_LAST_SALES_ID, 0) + 1


def read_fact(warehouse: Warehouse) -> DataFrame:
    """Read the fact table without its partition column."""
    return warehouse.read(FACT).drop(*PARTITION_PERIODS)


def read_sales_between(warehouse: Warehouse, start_key: int, end_key: int) -> DataFrame:
    """Read the fact rows in an inclusive date key range. Unlike a plain ``date_key`` filter, this prunes partitions."""
    partition_col = warehouse.partition_column(FACT)
    partition_filter = F.col(partition_col).between(
        PARTITION_PERIODS[partition_col](F.lit(start_key)),
        PARTITION_PERIODS[partition_col](F.lit(end_key)),
    )
    return (
        warehouse.read(FACT)
        .filter(partition_filter & F.col("date_key").between(start_key, end_key))
        .drop(partition_col)
    )


def find_sales(warehouse: Warehouse, key: str, value: str | int) -> DataFrame:
    """Return the fact rows where the lookup column ``key`` equals ``value``."""
    if key == "date_key":
        return read_sales_between(warehouse, int(value), int(value))
    return read_fact(warehouse).filter(F.col(key) == value)


def profile_lookups(warehouse: Warehouse) -> DataFrame:
    """Compute line count and revenue for each key's most and least frequent value, and for the whole fact table.

    These are the slowest and the fastest lookups that the layout has to serve.
    """
    all_sales = read_fact(warehouse)
    counts = (
        unpivot_keys(all_sales, LOOKUP_KEYS).groupBy("key_column", "key_value").count()
    )
    tiebreaker = F.expr(
        "if(key_column = 'date_key', lpad(key_value, 8, '0'), key_value)"
    )
    probe_values = counts.groupBy("key_column").agg(
        F.min_by("key_value", F.struct(-F.col("count"), tiebreaker)).alias("hot"),
        F.min_by("key_value", F.struct("count", tiebreaker)).alias("rare"),
    )

    def compute_totals(
        sales: DataFrame, key: str, probe: str, value: str | None
    ) -> DataFrame:
        labels = {"key_column": key, "probe": probe, "key_value": value}
        return sales.select(
            *(
                F.lit(label).cast("string").alias(name)
                for name, label in labels.items()
            ),
            line_count(),
            revenue(),
        )

    probe_totals = [
        compute_totals(
            find_sales(warehouse, row.key_column, row[probe]),
            row.key_column,
            probe,
            row[probe],
        )
        for row in probe_values.collect()
        for probe in ("hot", "rare")
    ]
    return union_all([*probe_totals, compute_totals(all_sales, "all", "all", None)])
