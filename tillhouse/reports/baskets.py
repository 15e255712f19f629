"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.reshape import union_all
from tillhouse.runtime import materialize


def build_baskets(sales: DataFrame) -> DataFrame:
    """Return each order's distinct products, excluding returns. Materialized because itemset mining rereads it."""
    purchases = sales.filter("order_id IS NOT NULL AND quantity > 0")
    return materialize(
        purchases.selectExpr("order_id AS basket", "product_id AS item").distinct(),
        "baskets",
    )


def basket_product_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with confidence and lift."""
    baskets = build_baskets(sales)
    frequent_items, pairs = frequent_itemsets(baskets, min_baskets, max_size=2)
    pairs = pairs.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "basket_count"
    )
    for side in ("a", "b"):
        item_counts = frequent_items.selectExpr(
            f"items[0] AS product_{side}", f"basket_count AS baskets_{side}"
        )
        pairs = lookup_join(pairs, item_counts, f"product_{side}")
    total_baskets = baskets.select(F.count_distinct("basket")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        "basket_count",
        safe_divide("basket_count", "baskets_a").alias("confidence_a_to_b"),
        safe_divide("basket_count", "baskets_b").alias("confidence_b_to_a"),
        (
            safe_divide("basket_count", "baskets_a")
            * safe_divide(total_baskets, "baskets_b")
        ).alias("lift"),
    )


def frequent_product_sets(
    sales: DataFrame, min_baskets: int = 5, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """Return itemsets of ``min_size`` to ``max_size`` products that occur in at least ``min_baskets`` orders."""
    itemsets_by_size = list(
        frequent_itemsets(build_baskets(sales), min_baskets, max_size)
    )
    return union_all(itemsets_by_size[min_size - 1 :]).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "basket_count",
    )
