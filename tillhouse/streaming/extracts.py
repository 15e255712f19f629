"""Incrementally ingest extract files from the drop folders into staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse import filesystem
from tillhouse.plans.staging import append_extracts
from tillhouse.runtime import materialize, scratch_scope
from tillhouse.schema import FILE_LOG
from tillhouse.sources.discovery import (
    EXTRACT_PATTERN,
    DropFolders,
    list_files,
    name_matches,
)
from tillhouse.sources.headers import check_headers
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_foreach_batch


def watch_extracts(
    spark: SparkSession, source: DropFolders, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that stages new extracts, quarantines bad records and writes headers to the file log.

    Each path is loaded once, so files must be fully written before they get their final name. Only the
    current file name pattern is matched. There is no fallback pattern, because a stream cannot rule
    out a matching file arriving later.

    Spark's file source skips empty files and folders such as ``_late``, and keeps all file names in
    memory, so a rate source is used purely as a trigger. Each micro-batch lists the folders as a full
    load does and ingests the files missing from the file log. The log is published together with the
    rows, so retrying a batch after a crash is idempotent.
    """
    root = filesystem.qualify_path(spark, target)
    folders = DropFolders(source.qualified(spark), source.recursive)

    def stage_new_extracts(*_: object) -> None:
        warehouse = Warehouse(spark, root)
        with scratch_scope(spark):
            new_extracts = materialize(
                _find_unprocessed_extracts(warehouse, list_files(spark, folders)),
                "arrivals",
            )
            if FILE_LOG not in warehouse or not new_extracts.isEmpty():
                append_extracts(warehouse, check_headers(new_extracts), quarantine=True)
                warehouse.publish()

    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_foreach_batch(
        trigger_stream, root, "arrivals", stage_new_extracts, every
    )


def _find_unprocessed_extracts(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return extracts that are not in the file log, or that were logged as empty and now contain data."""
    extracts = files.filter(name_matches(EXTRACT_PATTERN))
    if FILE_LOG not in warehouse:
        return extracts
    file_log = warehouse.read(FILE_LOG).selectExpr(
        "path AS logged_path", "size_bytes AS logged_size"
    )
    return extracts.join(
        file_log,
        F.expr("path = logged_path AND (logged_size > 0 OR size_bytes = 0)"),
        "left_anti",
    )
