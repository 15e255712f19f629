"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.salting import SALT_COLUMN, salt_hot_keys
from tillhouse.runtime import fits_broadcast


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    skew_of: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table that has at most one row per join key.

    Uses a broadcast join if the lookup table is known to be small, and otherwise a shuffle join
    with hot keys salted. See ``salt_hot_keys`` for ``skew_of`` and ``spread_by``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, "left")
    left_df, right_df = salt_hot_keys(
        df, lookup_df, join_keys, skew_of=skew_of, spread_by=spread_by
    )
    return left_df.join(right_df, [*join_keys, SALT_COLUMN], "left").drop(SALT_COLUMN)


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag_col: str,
    *,
    skew_of: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key exists in ``lookup_df``, which must have unique keys."""
    joined_df = lookup_join(
        df,
        lookup_df.select(key, F.lit(True).alias(flag_col)),
        key,
        skew_of=skew_of,
        spread_by=spread_by,
    )
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))
