"""Compare the generic operators with brute-force implementations on skewed input."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import to_multiset, values
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.cube import cube_with_distinct_counts
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import assign_ids
from tillhouse.operators.salting import is_skewed_key
from tillhouse.runtime import create_small_df


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [("a", 1, "O9", None), ("a", 1, "O10", "x"), ("a", None, "O99", "y")]
    rows += [("b", 2, None, "p"), ("b", 2, None, "q")]
    df = create_small_df(
        spark, rows, "key string, day int, order_id string, city string"
    )
    assert set(to_multiset(latest_per_key(df, ["key"], ["day", "order_id"]))) == {
        rows[0],
        rows[4],
    }


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("spread_by", [None, "id"])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_salts_skewed_key_without_changing_results(
    spark, configure, hot_key, spread_by
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    df = spark.range(0, 30_000, numPartitions=32).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 5000) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "concat('name ', id) AS name")

    joined = lookup_join(df, lookup_df, "key", spread_by=spread_by)

    assert to_multiset(joined) == to_multiset(df.join(lookup_df, "key", "left"))
    assert (
        max(values(joined.groupBy(F.spark_partition_id()).count(), "count"))
        < 30_000 / 4
    )


def test_ids_are_contiguous_and_stable_for_duplicate_rows(spark):
    numbered, ids = assign_ids(
        spark.range(0, 5000, numPartitions=7).selectExpr("id % 3 AS value"),
        "row_id",
        start=11,
    )
    assert ids == range(11, 5011)
    assert values(numbered, "row_id") == list(range(11, 5011))
    assert to_multiset(numbered) == to_multiset(numbered.repartition(3))
    assert assign_ids(spark.range(0), "row_id")[0].isEmpty()


def test_asof_join_matches_latest_record_on_or_before_date(spark):
    rng = random.Random(1)
    sales = [
        (sale_id, rng.choice(["hot", "hot", "b", "c", None]), rng.randrange(60))
        for sale_id in range(500)
    ]
    prices = {
        (key, day): rng.randrange(100)
        for key in ("hot", "b", None)
        for day in rng.sample(range(10, 50), 6)
    }

    joined = asof_join(
        create_small_df(spark, sales, "id int, key string, day int"),
        create_small_df(
            spark,
            [(*key_day, price) for key_day, price in prices.items()],
            "key string, since int, price int",
        ),
        "key",
        "day",
        "since",
        spread_by="id",
    )

    def get_effective_price(key, day):
        candidates = [
            (since, price)
            for (k, since), price in prices.items()
            if key and k == key and since <= day
        ]
        return max(candidates, default=(None, None))

    assert to_multiset(joined) == Counter(
        (*sale, *get_effective_price(*sale[1:])) for sale in sales
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = list(range(1000, 1200))
    random.Random(2).shuffle(chain)
    star = [(5000, leaf) for leaf in range(2000, 2500)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]

    components = dict(
        connected_components(create_small_df(spark, edges, "a int, b int")).collect()
    )

    expected = {1000: chain, 2000: [5000, *range(2000, 2500)], 1: [1, 2, 3]}
    assert components == {
        node: min_node for min_node, nodes in expected.items() for node in nodes
    }


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(create_small_df(spark, [], "a int, b int")).isEmpty()


@pytest.mark.parametrize(("block_items", "min_baskets"), [(100, 3), (5, 3), (2, 1)])
def test_itemset_counts_are_exact_for_any_block_size(spark, block_items, min_baskets):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(18), rng.choice([1, 2, 3, 4, 5, 6, 9, 14])))
        for _ in range(30)
    ]
    baskets += baskets[:8]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    levels = frequent_itemsets(
        create_small_df(spark, rows, "basket int, item int"),
        min_baskets,
        3,
        block_items,
    )

    for size, level in enumerate(levels, 1):
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        assert {tuple(items): count for items, count in level.collect()} == {
            items: count for items, count in counts.items() if count >= min_baskets
        }


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    """Enumerating every pair in the 60,000-item basket would produce 1.8 billion rows."""
    items = spark.range(60_000).selectExpr("id AS item")
    basket_items = items.selectExpr(
        "explode(array(-1, item div 2, 100000 + item div 2)) AS basket", "item"
    )
    _, pairs = frequent_itemsets(basket_items, min_baskets=3, max_size=2)
    assert to_multiset(pairs, "basket_count") == {(3,): 30_000}


def test_duplicate_baskets_are_expanded_only_once(spark):
    """Expanding each basket separately would produce 310 million 5-itemsets."""
    basket_items = spark.range(20_000).selectExpr(
        "id AS basket", "explode(sequence(1, 20)) AS item"
    )
    *_, five_itemsets = frequent_itemsets(basket_items, min_baskets=5, max_size=5)
    assert to_multiset(five_itemsets, "basket_count") == {(20_000,): math.comb(20, 5)}


def test_cube_matches_builtin_cube(spark):
    rng = random.Random(4)
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in (2, 2, 3, 25, 9))
        for _ in range(300)
    ]
    df = create_small_df(spark, rows, "a int, b int, c int, buyer int, amount int")
    cube = cube_with_distinct_counts(
        df, ["a", "b", "c"], {"total": "amount"}, {"buyers": "buyer"}
    )
    expected = df.cube("a", "b", "c").agg(
        F.grouping_id().alias("rolled_up"),
        F.sum("amount").alias("total"),
        F.count_distinct("buyer").alias("buyers"),
    )
    assert to_multiset(cube) == to_multiset(expected, *cube.columns)


def test_only_high_frequency_keys_are_flagged_as_skewed(spark):
    df = spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert {row.key for row in df.filter(is_skewed_key(df, ["key"])).collect()} == {
        -1,
        None,
    }
    assert df.filter(~is_skewed_key(df, ["id"])).count() == 3_000
