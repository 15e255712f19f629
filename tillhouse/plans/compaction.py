"""Table maintenance: compact small files left by merges and streams, and remove superseded versions."""

import logging
import math
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.functions.dates import key_year
from tillhouse.functions.measures import line_count, revenue
from tillhouse.operators.reshape import union_all
from tillhouse.plans.layout import append_prepartitioned, repartition_by_range
from tillhouse.schema import FACT, FACT_COLUMNS, build_ddl
from tillhouse.sources.retention import remove_superseded
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Files of at least this fraction of the target size are skipped, unless the whole partition fits in one file.
_MIN_FILE_SIZE_RATIO = 0.75


def run_maintenance(
    spark: SparkSession,
    target: str,
    *,
    file_bytes: int = 128 << 20,
    keep_for: timedelta = timedelta(days=1),
) -> list[str]:
    """Compact and publish every warehouse table, then remove versions superseded over ``keep_for`` ago.

    Readers see the same rows throughout, even if the job is interrupted. Only versions written by this
    process are deleted; the paths of the others are returned for the storage administrator to remove.
    """
    warehouse = Warehouse(spark, target)
    if compacted_tables := [
        name
        for name in warehouse.table_names
        if compact_table(warehouse, name, file_bytes)
    ]:
        warehouse.publish()
    log.info("Compacted %s", ", ".join(compacted_tables) or "nothing")
    return [
        f"{warehouse.root}/{path}"
        for path in remove_superseded(spark, warehouse.root, keep_for)
    ]


def compact_table(warehouse: Warehouse, table_name: str, file_bytes: int) -> bool:
    """Compact each partition's small files toward a target size of ``file_bytes``; return whether any were rewritten.

    This is idempotent: a partition is skipped if its small files all come from one write, as compacted files do.
    """
    partitions = defaultdict(dict)
    for file, size in warehouse.file_sizes(table_name).items():
        partitions[
            file.split("/")[-2] if warehouse.partition_column(table_name) else None
        ][file] = size

    compacted_dfs, single_file_partitions = [], {}
    for folder, sizes in partitions.items():
        size_threshold = (
            math.inf
            if sum(sizes.values()) <= file_bytes
            else _MIN_FILE_SIZE_RATIO * file_bytes
        )
        small_files = [file for file, size in sizes.items() if size < size_threshold]
        num_output_files = math.ceil(sum(map(sizes.get, small_files)) / file_bytes)
        if (
            num_output_files >= len(small_files)
            or len({file.split("/")[2] for file in small_files}) == 1
        ):
            continue
        if num_output_files == 1 and folder:
            single_file_partitions[folder] = small_files
        else:
            df = warehouse.take_files(table_name, small_files)
            compacted_dfs.append(
                repartition_by_range(df, num_output_files)
                if table_name == FACT
                else df.repartition(num_output_files)
            )
    if single_file_partitions:
        df = warehouse.take_files(
            table_name,
            [
                file
                for small_files in single_file_partitions.values()
                for file in small_files
            ],
        )
        compacted_dfs.append(_repartition_by_folder(df, list(single_file_partitions)))
    if compacted_dfs and table_name == FACT:
        append_prepartitioned(warehouse, union_all(compacted_dfs))
    elif compacted_dfs:
        warehouse.append(table_name, union_all(compacted_dfs))
    return bool(compacted_dfs)


def _repartition_by_folder(df: DataFrame, folders: list[str]) -> DataFrame:
    """Repartition to one task per source folder. A union of single-partition shuffles would run as one task."""
    folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    with_task_id_df = df.withColumn(
        "_task", F.array_position(F.lit(folders), folder).cast("int") - 1
    )
    return with_task_id_df.repartitionById(len(folders), "_task").drop("_task")


def get_storage_stats_by_year(warehouse: Warehouse) -> DataFrame:
    """Return yearly revenue and line, id and file counts across all stored fact files, including unreferenced ones."""
    reader = warehouse.spark.read.schema(build_ddl(FACT_COLUMNS)).option(
        "recursiveFileLookup", True
    )
    stored_df = reader.parquet(filesystem.escape_glob(warehouse.home(FACT))).select(
        "*", "_metadata.file_path"
    )
    count_exprs = F.count_distinct("sales_id").alias("distinct_ids"), F.count_distinct(
        "file_path"
    ).alias("files")
    return stored_df.groupBy(key_year().alias("year")).agg(
        line_count(), revenue(), *count_exprs
    )
