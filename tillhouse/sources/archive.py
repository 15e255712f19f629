"""Restore a delivery from an archive table that stores one file per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.runtime import default_settings, new_scratch_path
from tillhouse.sources import file_tasks
from tillhouse.sources.discovery import DropFolders
from tillhouse.sources.tables import EXTRACT_FILES, read_table

# Each row holds a whole file, so a default-sized Arrow batch would send a Python worker thousands of files.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}


def unpack_archive(archive_df: DataFrame, output_dir: str) -> DropFolders:
    """Write each ``file_text`` unchanged to its ``file_path`` under ``output_dir``, using the executors."""
    output_dir = filesystem.qualify_path(archive_df.sparkSession, output_dir)
    filesystem.make_directory(archive_df.sparkSession, output_dir)
    files_df = archive_df.select(
        F.lit(output_dir).alias("folder"),
        "file_path",
        F.col("file_text").cast("binary"),
    )
    files_df = files_df.repartition(
        archive_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    with default_settings(archive_df.sparkSession, _SMALL_BATCH_SETTINGS):
        file_tasks.flat_map(
            files_df, file_tasks.write_file, "path string"
        ).write.format("noop").mode("append").save()
    return DropFolders([output_dir], recursive=True)


def restore_delivery(spark: SparkSession, data_dir: str) -> DropFolders:
    """Unpack the archived delivery in ``data_dir`` into new drop folders in shared scratch storage."""
    return unpack_archive(
        read_table(spark, data_dir, EXTRACT_FILES), new_scratch_path(spark, "delivery")
    )
