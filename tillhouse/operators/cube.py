"""Cube aggregation with exact distinct counts that avoids expanding rows before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Compute sums and exact distinct counts for every grouping set of ``dimensions``.

    ``sums`` and ``distinct`` map output names to input columns, and ``rolled_up`` is the grouping id.
    Spark's built-in cube would shuffle every row once per grouping set and distinct count. Here sums
    are rolled up from the base (finest-grain) cells. For a distinct count, each id's base cells are
    collected into a set, bounded by the cube's size, and the id is counted once per ancestor cell.
    Cells are identified by hash; a collision fails the job instead of producing wrong counts.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    base_df = df.groupBy(*dimensions).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    cube_df = base_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs
    )

    dimension_hashes = F.struct(*(F.xxhash64(name).alias(name) for name in dimensions))
    cube_df = cube_df.withColumn(
        "_cell", _ancestor_cell_hashes(F.xxhash64, dimensions)[F.col("rolled_up")]
    )
    is_unique = F.count("*").over(Window.partitionBy("_cell")) == 1
    cube_df = cube_df.withColumn(
        "_cell",
        F.when(is_unique, F.col("_cell")).otherwise(
            F.raise_error("Two cube cells share a hash.")
        ),
    )
    for name, key in distinct.items():
        cells_by_key_df = (
            df.filter(F.isnotnull(key))
            .groupBy(key)
            .agg(F.collect_set(dimension_hashes).alias("finest"))
        )
        ancestors = F.transform(
            "finest", lambda cell: _ancestor_cell_hashes(cell.getField, dimensions)
        )
        exploded_df = cells_by_key_df.select(
            F.explode(F.array_distinct(F.flatten(ancestors))).alias("_cell")
        )
        cube_df = cube_df.join(
            exploded_df.groupBy("_cell").agg(F.count("*").alias(name)), "_cell", "left"
        )
    return cube_df.select(
        "rolled_up",
        *dimensions,
        *sums,
        *(F.zeroifnull(name).alias(name) for name in distinct)
    )


def _ancestor_cell_hashes(
    get_hash: Callable[[str], Column], dimensions: Sequence[str]
) -> Column:
    """Return the hashes of all cube cells that contain a base cell, indexed by grouping id."""
    hashes = [get_hash(name) for name in reversed(dimensions)]
    return F.array(
        *(
            F.xxhash64(
                F.lit(grouping_id),
                *(
                    value
                    for bit, value in enumerate(hashes)
                    if not grouping_id >> bit & 1
                )
            )
            for grouping_id in range(2 ** len(dimensions))
        )
    )
