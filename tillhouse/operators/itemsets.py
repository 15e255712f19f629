"""Exact level-wise frequent itemset mining.

Each level pairs up the frequent extensions of an itemset, the ``prefix``, so only candidates built
from frequent itemsets are counted. Baskets with identical items are deduplicated, with their count
carried forward as ``weight``.

Baskets of any size are counted, but large ones are pruned before pair generation. Two items that
share ``min_baskets`` baskets must share one that is not among the ``min_baskets - 1`` largest of
either (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Each item is therefore excluded
from its largest baskets, which are only probed for candidate pairs found in the others. The rest of
a large basket is split into blocks that are processed by separate tasks.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import union_all
from tillhouse.runtime import materialize

BLOCK_ITEMS = 100

_BASKET_COLUMNS = ["prefix", "basket", "weight"]
_ITEMSET_COLUMNS = ["prefix", "item"]


def frequent_itemsets(
    df: DataFrame, min_baskets: int, max_size: int, block_size: int = BLOCK_ITEMS
) -> Iterator[DataFrame]:
    """Yield the itemsets that occur in at least ``min_baskets`` baskets, for each size from 1 to ``max_size``.

    ``df`` has one row per distinct ``basket`` and ``item``. Each result has ``items``, in
    ascending order, and ``basket_count``. ``block_size`` affects only how the work is partitioned.
    """
    empty_prefix = F.array().cast(f"array<{dict(df.dtypes)['item']}>")
    occurrences_df = df.select(
        empty_prefix.alias("prefix"),
        "basket",
        F.lit(1).cast("bigint").alias("weight"),
        "item",
    )
    may_have_large_baskets = True
    for size in range(1, max_size + 1):
        support_df = occurrences_df.groupBy(*_ITEMSET_COLUMNS).agg(
            F.sum("weight").alias("basket_count")
        )
        frequent_df = materialize(
            support_df.filter(F.col("basket_count") >= min_baskets), "frequent"
        )
        yield frequent_df.select(
            F.array_append("prefix", F.col("item")).alias("items"), "basket_count"
        )
        if size == max_size:
            return

        extensions_df = (
            lookup_join(occurrences_df, frequent_df, _ITEMSET_COLUMNS)
            .filter("basket_count IS NOT NULL")
            .drop("basket_count")
        )
        if may_have_large_baskets:
            extensions_df = (
                materialize(extensions_df, "extensions") if size > 1 else extensions_df
            )
            basket_sizes_df = extensions_df.groupBy(*_BASKET_COLUMNS).agg(
                F.count("*").alias("size")
            )
            large_baskets_df = materialize(
                basket_sizes_df.filter(F.col("size") > block_size), "large-baskets"
            )
            may_have_large_baskets = not large_baskets_df.isEmpty()
        pairs_df = (
            _mixed_basket_pairs(
                extensions_df, large_baskets_df, min_baskets, block_size
            )
            if may_have_large_baskets
            else _small_basket_pairs(extensions_df)
        )
        occurrences_df = pairs_df.withColumn(
            "prefix", F.array_append("prefix", F.col("first"))
        ).drop("first")


def _small_basket_pairs(extensions_df: DataFrame) -> DataFrame:
    """Generate item pairs (``first`` < ``item``) for baskets known to fit in one block."""
    baskets_df = (
        extensions_df.groupBy(*_BASKET_COLUMNS)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
        .groupBy("prefix", "items")
        .agg(F.min("basket").alias("basket"), F.sum("weight").alias("weight"))
    )
    return _generate_pairs(materialize(baskets_df, "small-baskets"), "items", "items")


def _generate_pairs(blocks_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    pairs_df = blocks_df.withColumn("first", F.explode(left_col)).withColumn(
        "item", F.explode(right_col)
    )
    return pairs_df.filter(F.col("first") < F.col("item")).select(
        *_BASKET_COLUMNS, "first", "item"
    )


def _mixed_basket_pairs(
    extensions_df: DataFrame,
    large_baskets_df: DataFrame,
    min_baskets: int,
    block_size: int,
) -> DataFrame:
    """Return all occurrences of potentially frequent pairs, applying the prefix filter to large baskets."""
    with_size_df = lookup_join(extensions_df, large_baskets_df, _BASKET_COLUMNS)
    large_basket_items_df = materialize(
        with_size_df.filter("size IS NOT NULL"), "in-large-baskets"
    )
    size_window = Window.partitionBy(*_ITEMSET_COLUMNS).orderBy(
        F.desc("size"), "basket"
    )
    ranked_df = large_basket_items_df.withColumn(
        "rank", F.row_number().over(size_window)
    )
    excluded_df = materialize(
        ranked_df.filter(F.col("rank") < min_baskets).select(*_BASKET_COLUMNS, "item"),
        "sitting-out",
    )
    included_df = large_basket_items_df.join(
        excluded_df, [*_BASKET_COLUMNS, "item"], "left_anti"
    )

    pairs_df = _small_basket_pairs(with_size_df.filter("size IS NULL")).unionByName(
        _large_basket_pairs(included_df, block_size)
    )
    pairs_df = materialize(pairs_df, "proposed-pairs")
    candidates_df = pairs_df.select("prefix", "first", "item").distinct()
    excluded_baskets_df = excluded_df.groupBy(*_ITEMSET_COLUMNS).agg(
        F.collect_list(F.struct("basket", "weight")).alias("baskets")
    )

    def probe_baskets(
        excluded_col: str, other_col: str, items_df: DataFrame
    ) -> DataFrame:
        """Find baskets where one item of a candidate pair was excluded and the other is in ``items_df``."""
        probes_df = lookup_join(
            candidates_df,
            excluded_baskets_df.withColumnRenamed("item", excluded_col),
            ["prefix", excluded_col],
        )
        probes_df = probes_df.select("prefix", F.inline("baskets"), "first", "item")
        return probes_df.join(
            items_df.withColumnRenamed("item", other_col),
            [*_BASKET_COLUMNS, other_col],
            "left_semi",
        )

    return union_all(
        [
            pairs_df,
            probe_baskets("first", "item", large_basket_items_df),
            probe_baskets("item", "first", included_df),
        ]
    )


def _large_basket_pairs(items_df: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for large baskets with a blockwise self-join, so no task holds a whole basket."""
    block_counts_df = items_df.groupBy(*_BASKET_COLUMNS).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks_df = (
        lookup_join(items_df, block_counts_df, _BASKET_COLUMNS)
        .groupBy(
            *_BASKET_COLUMNS,
            "blocks",
            F.pmod(F.xxhash64("item"), "blocks").alias("block"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    replicated_df = blocks_df.select(
        *_BASKET_COLUMNS,
        F.col("items").alias("firsts"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    # Force a sort-merge join: a broadcast would leave all pair generation in the tasks of one side.
    return _generate_pairs(
        replicated_df.join(blocks_df.hint("merge"), [*_BASKET_COLUMNS, "block"]),
        "firsts",
        "items",
    )
