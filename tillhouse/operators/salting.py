"""Key salting to distribute the rows of hot keys across multiple tasks."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"

# A key outside the 1,000 most frequent can account for at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    skew_of: DataFrame | None = None,
    spread_by: str | None = None,
    tasks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides so that a shuffle on the keys and salt is balanced.

    Each hot key in ``df``, including null, is split into salt buckets according to its frequency,
    and its rows in ``lookup_df`` are replicated for each bucket. All other keys get salt 0.

    Args:
        skew_of: The DataFrame to scan for hot keys if ``df`` is expensive to compute. It only needs
            roughly the same key distribution.
        spread_by: A near-unique column to hash into the salt. Defaults to the row's partition id,
            which also separates identical rows but blocks predicate pushdown of later filters.
            Neither depends on row order, so salts are deterministic across task retries.
        tasks: The number of tasks to balance across. Defaults to ``spark.sql.shuffle.partitions``.
    """
    hot_keys = _find_skewed_keys(df if skew_of is None else skew_of, keys, tasks)
    cases = (
        F.when(F.xxhash64(*keys).isin(hashes), count)
        for count, hashes in hot_keys.items()
    )
    num_buckets = F.coalesce(*cases, F.lit(1))
    salt_source = F.hash(spread_by) if spread_by else F.spark_partition_id()
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return df.withColumn(
        SALT_COLUMN, F.pmod(salt_source, num_buckets)
    ), lookup_df.withColumn(SALT_COLUMN, all_salts)


def is_skewed_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys that exceed a quarter of the average rows per task (at most 1,000 keys)."""
    return F.xxhash64(*keys).isin(
        [
            key_hash
            for hashes in _find_skewed_keys(df, keys).values()
            for key_hash in hashes
        ]
    )


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> dict[int, list[int]]:
    """Return the hashes of keys that exceed a quarter of the average rows per task, grouped by salt bucket count.

    A fixed-size sketch finds them without shuffling rows. Its errors affect balance, never results.
    Bucket counts are rounded up to powers of two so that each row needs only a few set lookups.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows, top_keys = (
        df.select(F.xxhash64(*keys).alias("key_hash"))
        .selectExpr("count(*)", f"approx_top_k(key_hash, {_MAX_HOT_KEYS})")
        .first()
    )
    hot_keys = defaultdict(list)
    for key_hash, count in top_keys or []:
        num_buckets = math.ceil(4 * tasks * count / total_rows)
        if num_buckets > 1:
            hot_keys[1 << (num_buckets - 1).bit_length()].append(key_hash)
    return hot_keys
