"""Shared DataFrame helpers for the corpus operators."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.runtime import default_settings, new_scratch_path, scratch_scope

# Maximum size of the prefilter bitmap in 64-bit words, regardless of the number of ids.
_BITMAP_WORDS = 1 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` table from ``data_dir``."""
    return spark.read.parquet(filesystem.escape_glob(f"{data_dir}/{name}.parquet"))


def checkpoint_step(
    rows: DataFrame, label: str, *, bucket_by: str | None = None
) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up shuffle files that are no longer needed.

    Set ``bucket_by`` to bucket the output so that joins on that column don't need to shuffle it.
    """
    return checkpoint_result(
        rows.sparkSession, lambda: rows, label, bucket_by=bucket_by
    )


def checkpoint_result(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    label: str,
    *,
    bucket_by: str | None = None,
) -> DataFrame:
    """Checkpoint the result of ``build``, then delete any intermediate checkpoints it created."""
    return checkpoint_in_parts(spark, lambda: [build()], label, bucket_by=bucket_by)


def checkpoint_in_parts(
    spark: SparkSession,
    build: Callable[[], Sequence[DataFrame]],
    label: str,
    *,
    bucket_by: str | None = None,
) -> DataFrame:
    """Like ``checkpoint_result``, but write several parts, cleaning up each one's shuffle files before computing the next."""
    path = new_scratch_path(spark, label)
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with scratch_scope(spark):
        parts = build()
        with default_settings(spark, cleanup_conf):
            if bucket_by:
                return _write_buckets(spark, parts, path, bucket_by)
            for part in parts:
                part.write.parquet(path, mode="append")
    return spark.read.schema(parts[0].schema).parquet(filesystem.escape_glob(path))


def _write_buckets(
    spark: SparkSession, parts: Sequence[DataFrame], path: str, key: str
) -> DataFrame:
    """Write a bucketed table with one bucket per shuffle partition and read it back.

    Spark only reads bucketing metadata from the catalog. The table is external, so dropping it keeps the files.
    """
    table = f"tillhouse_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        for part in parts:
            writer = part.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
            # The same path is used for writing and reading, so it can't be escaped. Disable globbing instead.
            writer.saveAsTable(
                table, "parquet", "append", path=path, __globPaths__=False
            )
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def stash_columns(rows: DataFrame, **inputs: Column | str) -> DataFrame:
    """Rename all columns by position to avoid collisions with working columns, and add ``inputs``."""
    stashed_names = (f"_stowed_{i}" for i in range(len(rows.columns)))
    return rows.select("*", *inputs.values()).toDF(*stashed_names, *inputs)


def drop_stashed_column(
    stashed_df: DataFrame, rows: DataFrame, output: str
) -> DataFrame:
    """Drop the stashed column of ``rows`` that ``restore_columns`` will replace with ``output``, to avoid checkpointing it."""
    return stashed_df.drop(
        *(
            f"_stowed_{i}"
            for i, name in enumerate(rows.columns)
            if name.lower() == output
        )
    )


def restore_columns(result: DataFrame, rows: DataFrame, *outputs: str) -> DataFrame:
    """Restore the columns stashed from ``rows`` and append ``outputs``, replacing columns of the same name."""
    restored_cols = (
        F.col(f"_stowed_{i}").alias(name)
        for i, name in enumerate(rows.columns)
        if name.lower() not in outputs
    )
    return result.select(*restored_cols, *outputs)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def prefilter_by_bitmap(rows: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` may be in ``target_ids``, using a broadcast bitmap to avoid shuffling ``rows``.

    Follow with an exact join to remove false positives, which become increasingly common above roughly 10 million ids.
    """
    hash_expr = "xxhash64(bigint(doc_id))"
    word_index = F.expr(f"pmod({hash_expr} >> 6, {_BITMAP_WORDS})")
    bit_mask = F.expr(f"1L << int({hash_expr} & 63)")
    bitmap = target_ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def with_quality_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``rows`` to 0/1 ``quality`` labels on ``doc_id`` and deduplicate. Conflicting labels resolve to 0."""
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return rows.join(valid_labels, "doc_id").distinct()
