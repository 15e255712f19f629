"""Read tables by name from a data directory containing a warehouse or one ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import filesystem
from tillhouse.errors import MissingTableError
from tillhouse.schema import (
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    STAGING,
    STAGING_COLUMNS,
    build_ddl,
)
from tillhouse.sources.warehouse import Warehouse

# Archived extract files (one per row) and raw extract records (all fields as strings).
EXTRACT_FILES = "extract_files"
EXTRACT_ROWS = "extract_rows"
# Sales with targeted discounts. Uses the fact table's schema but is not part of the warehouse.
PROMO_SALES = "promo_sales"

# By default, a file stream ignores files last modified more than a week before the newest one.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

SCHEMAS = {
    EXTRACT_FILES: "file_path string, file_text string",
    EXTRACT_ROWS: ", ".join(
        ["row_id bigint", *(f"{name} string" for name in STAGING_COLUMNS)]
    ),
    STAGING: build_ddl(STAGING_COLUMNS),
    FACT: build_ddl(FACT_COLUMNS),
    PROMO_SALES: build_ddl(FACT_COLUMNS),
    **{dimension.table: build_ddl(dimension.columns) for dimension in DIMENSIONS},
}


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables. Warehouse tables are all read from the same release."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.release:
        return [warehouse.read(name) for name in names]
    for name in names:
        if not filesystem.find_paths(spark, warehouse.root, f"{name}.parquet"):
            raise MissingTableError(
                f"{warehouse.root} is no warehouse and has no {name}.parquet."
            )
    escaped_root = filesystem.escape_glob(warehouse.root)
    return [
        spark.read.schema(SCHEMAS[name]).parquet(f"{escaped_root}/{name}.parquet")
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table by name."""
    return read_tables(spark, data_dir, name)[0]


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the loyalty, customer, product and store dimensions, keyed by table name."""
    names = [dimension.table for dimension in DIMENSIONS]
    return dict(zip(names, read_tables(spark, data_dir, *names), strict=True))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Read the table's files as a streaming DataFrame.

    For a plain Parquet table, the stream also picks up files added later. For a warehouse table,
    it covers only the current release.
    """
    warehouse = Warehouse(spark, data_dir)
    paths = warehouse.folders(name) if warehouse.release else [f"{name}.parquet"]
    # A glob pattern can match a single file, whereas a literal streaming source path must be a directory.
    pattern = f"{filesystem.escape_glob(warehouse.root)}/{{{','.join(paths)}}}"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max_bytes_per_trigger, recursiveFileLookup=True
    )
    return reader.options(**ANY_FILE_AGE).parquet(pattern)
