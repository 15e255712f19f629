"""Seeded shuffle of a corpus into shards of equal row count, using only built-in expressions.

This is a two-pass external shuffle. The first pass partitions records into buckets by a seeded hash.
The second shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a
uniform permutation of the corpus, which is split into equal contiguous shards.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.errors import ConfigurationError
from tillhouse.llm.frames import (
    restore_columns,
    checkpoint_step,
    stash_columns,
    text_or_empty,
)
from tillhouse.runtime import create_small_df


def record_size() -> Column:
    """Return the text size in UTF-8 bytes (0 if null), plus one byte for the record terminator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 64 << 20,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, both numbered consecutively from 0.

    Shard row counts differ by at most one. The order depends on the rows, seed and bucket sizes, but not
    on input partitioning. Texts cross the network once, and duplicate texts are distributed like any other
    rows. Every row gets its own slot, even with a null id or text; rows with the same id and text
    are ordered arbitrarily among themselves. Empty input produces empty output.

    The bucket count is chosen to keep the mean bucket size within both ``bucket_bytes`` and ``bucket_rows``.
    """
    if min(n_shards, bucket_bytes, bucket_rows) < 1:
        raise ConfigurationError(
            "Sharding needs at least one shard, and buckets with room for a row."
        )
    hashed_df = stash_columns(
        docs, draw=F.xxhash64(F.lit(seed), "doc_id", "text"), size=record_size()
    )
    metadata_df = checkpoint_step(hashed_df.select("draw", "size"), "shard-ledger")
    n_rows, total_bytes = metadata_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()

    n_buckets_by_size = math.ceil(total_bytes / bucket_bytes)
    n_buckets = max(1, n_buckets_by_size, math.ceil(n_rows / bucket_rows))
    n_tasks = min(
        n_buckets,
        max(
            n_buckets_by_size,
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    partition_cols = {
        "bucket": F.expr(f"pmod(draw, {n_buckets})"),
        "task": F.expr(f"int(pmod(draw, {n_buckets}) * {n_tasks} DIV {n_buckets})"),
    }
    rows_per_task = dict(
        sorted(
            metadata_df.withColumns(partition_cols).groupBy("task").count().collect()
        )
    )
    task_offsets = zip(
        rows_per_task, accumulate(rows_per_task.values(), initial=0), strict=False
    )
    task_offsets_df = F.broadcast(
        create_small_df(docs.sparkSession, task_offsets, "task int, first bigint")
    )

    partitioned_df = hashed_df.withColumns(partition_cols).repartitionById(
        n_tasks, "task"
    )
    shuffled_df = _shuffle_buckets(
        partitioned_df, seed, deck_rows=2 * bucket_rows + 64
    ).join(task_offsets_df, "task")
    index_in_task = (
        F.row_number().over(Window.partitionBy("task").orderBy("bucket", "place")) - 1
    )
    sharded_df = (
        shuffled_df.withColumn("position", F.col("first") + index_in_task)
        .withColumn("shard", F.expr(f"int(position * {n_shards} DIV {n_rows or 1})"))
        .withColumn(
            "slot",
            F.expr(
                f"position - (bigint(shard) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
            ),
        )
    )
    return restore_columns(sharded_df, docs, "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``output_dir`` and return the written data.

    Each task holds a contiguous range of rows, so reading a shard's files in name order yields slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        filesystem.escape_glob(output_dir)
    )


def fisher_yates_position(start: Column, size: Column, seed: Column) -> Column:
    """Return the final index of the item at ``start`` after a seeded Fisher-Yates shuffle of ``size`` items.

    Step t swaps index t with a uniformly random index from 0 to t. Each item tracks its own index, starting
    from the first swap that can affect it, so no array of records is ever built or copied.
    """

    def swap(index: Column, step: Column) -> Column:
        swap_index = F.pmod(F.xxhash64(seed, step), step + 1).cast("int")
        return (
            F.when(index == step, swap_index)
            .when(index == swap_index, step)
            .otherwise(index)
        )

    return F.aggregate(F.sequence(start, size - 1), start, swap)


def _shuffle_buckets(partitioned_df: DataFrame, seed: int, deck_rows: int) -> DataFrame:
    """Add ``place``, each row's shuffled index in its bucket. Buckets skewed by duplicates are shuffled in chunks."""
    bucket_window = Window.partitionBy("task", "bucket").orderBy("draw")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = partitioned_df.withColumns(
        {
            "rank": F.row_number().over(bucket_window) - 1,
            "rows": F.count("*").over(unbounded_window),
        }
    )
    chunked_df = ranked_df.withColumn("deck", F.col("rank") - F.col("rank") % deck_rows)
    keyed_df = chunked_df.withColumn("key", F.xxhash64(F.lit(seed), "bucket", "deck"))
    chunk_size = F.least(F.col("rows") - F.col("deck"), F.lit(deck_rows)).cast("int")
    return keyed_df.withColumn(
        "place",
        F.col("deck")
        + fisher_yates_position(F.col("rank") % deck_rows, chunk_size, F.col("key")),
    )
