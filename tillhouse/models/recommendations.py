"""Recommend products that a customer hasn't bought yet.

The model is item-to-item: association strength measures how much more often one product's orders
contain another than expected by chance. Pair counts are exact over all orders of any size, and a
customer's purchases are weighted equally. Candidate generation avoids scoring the full catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import running_totals
from tillhouse.operators.reshape import union_all
from tillhouse.operators.salting import SALT_COLUMN, salt_hot_keys
from tillhouse.runtime import materialize

# Added to a product's order count so that a small sample can't produce a strong association.
_SHRINKAGE = 10
# A customer's best-seller candidates are generated in chunks of this size, spread across tasks.
_RANKS_AT_ONCE = 1000
# Candidates far outnumber purchases and are aggregated in memory, so their count determines the task count.
_OFFERS_PER_TASK = 500_000


def recommend_products(
    sales: DataFrame, n: int = 5, min_orders: int = 2, min_strength: float = 0.02
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products in ``sales``, or all of them if there are fewer.

    A product's ``score`` is its association with the customer's purchases plus the share of all customers
    who bought it, so best-sellers act as a fallback for sparse histories. An association requires at least
    ``min_orders`` shared orders and must exceed chance by ``min_strength`` of the source product's orders.
    """
    purchases = materialize(
        sales.select("customer_id", "product_id").distinct(), "purchases"
    )
    purchase_counts = materialize(
        purchases.groupBy("customer_id").agg(F.count("*").alias("owned")), "owned"
    )
    popularity = _product_popularity(purchases, purchase_counts)
    associations = lookup_join(
        _product_associations(sales, min_orders, min_strength), popularity, "product_id"
    )

    n_candidates = _count_candidates(purchase_counts, popularity, associations, n)
    tasks = max(
        n_candidates // _OFFERS_PER_TASK + 1,
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    flagged_purchases = purchases.withColumn("bought", F.lit(True))
    candidates = union_all(
        [
            _related_product_candidates(purchases, associations, tasks),
            _best_seller_candidates(purchase_counts, popularity, n, tasks),
            flagged_purchases,
        ]
    )

    # The aggregation, join and partial ranking share one shuffle, so only each partition's top rows are shuffled again.
    salted = salt_hot_keys(
        candidates,
        purchase_counts,
        ["customer_id"],
        skew_of=purchases,
        spread_by="product_id",
        tasks=tasks,
    )
    candidates, purchase_counts = (
        side.repartition(tasks, "customer_id", SALT_COLUMN) for side in salted
    )
    aggregated = candidates.groupBy("customer_id", SALT_COLUMN, "product_id").agg(
        F.zeroifnull(F.sum("strength")).alias("strength"),
        F.max("share").alias("share"),
        F.count("bought").alias("had"),
    )
    unpurchased = aggregated.filter("had = 0").join(
        purchase_counts.hint("shuffle_hash"), ["customer_id", SALT_COLUMN], "left"
    )
    scored = unpurchased.withColumn("score", F.expr("strength / sqrt(owned) + share"))
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return scored.select(
        "customer_id", position.alias("position"), "product_id", "score"
    ).filter(F.col("position") <= n)


def _product_popularity(purchases: DataFrame, purchase_counts: DataFrame) -> DataFrame:
    """Compute the ``share`` of all customers who bought each product, and the product's ``rank`` by that share."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = running_totals(
        buyer_counts, [F.desc("buyers"), "product_id"], {"rank": F.lit(1)}
    )
    share = F.col("buyers") / purchase_counts.select(F.count("*")).scalar()
    return materialize(
        ranked.select("product_id", "rank", share.alias("share")), "popularity"
    )


def _product_associations(
    sales: DataFrame, min_orders: int, min_strength: float
) -> DataFrame:
    """Compute the directed association ``strength`` from each ``source`` product to a ``product_id``."""
    lines = sales.filter("order_id IS NOT NULL").selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    basket_items = materialize(lines.distinct(), "baskets")
    singletons, pairs = frequent_itemsets(basket_items, min_orders, max_size=2)
    pairs = pairs.selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (source, product_id)",
        "basket_count",
    )
    pair_stats = pairs
    for join_key in ("source", "product_id"):
        order_counts = singletons.selectExpr(
            f"items[0] AS {join_key}", f"double(basket_count) AS {join_key}_orders"
        )
        pair_stats = lookup_join(pair_stats, order_counts, join_key, skew_of=pairs)
    expected_count = (
        F.expr("source_orders * product_id_orders")
        / basket_items.select(F.count_distinct("basket")).scalar()
    )
    strength = (F.col("basket_count") - expected_count) / (
        F.col("source_orders") + _SHRINKAGE
    )
    # Cast to decimal so that scores don't depend on summation order.
    associations = pair_stats.select(
        "source", "product_id", strength.cast("decimal(12,9)").alias("strength")
    )
    return materialize(
        associations.filter(F.col("strength") >= min_strength), "relations"
    )


def _count_candidates(
    purchase_counts: DataFrame, popularity: DataFrame, associations: DataFrame, n: int
) -> int:
    """Count related-product, best-seller and purchase rows across all customers without generating them."""
    n_customers, n_purchases = purchase_counts.select(
        F.count("*"), F.zeroifnull(F.sum("owned"))
    ).first()
    source_counts = (
        associations.groupBy(F.col("source").alias("product_id"))
        .count()
        .join(popularity, "product_id")
    )
    (related_per_customer,) = source_counts.selectExpr(
        "zeroifnull(sum(count * share))"
    ).first()
    return round(n_customers * (related_per_customer + n)) + 2 * n_purchases


def _related_product_candidates(
    purchases: DataFrame, associations: DataFrame, tasks: int
) -> DataFrame:
    """Generate candidates from the products associated with each customer's purchases."""
    join_keys = ["source", SALT_COLUMN]
    histories = purchases.toDF("customer_id", "source")
    salted = salt_hot_keys(
        histories, associations, ["source"], spread_by="customer_id", tasks=tasks
    )
    histories, associations = (side.repartition(tasks, *join_keys) for side in salted)
    return histories.join(associations.hint("merge"), join_keys).select(
        "customer_id", "product_id", "strength", "share"
    )


def _best_seller_candidates(
    purchase_counts: DataFrame, popularity: DataFrame, n: int, tasks: int
) -> DataFrame:
    """Generate the top ``owned + n`` products per customer, so that ``n`` remain after excluding purchases."""
    max_rank = F.col("owned") + n
    chunks = purchase_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_AT_ONCE)))
    )
    ranks = F.explode(
        F.sequence("first", F.least(F.col("first") + _RANKS_AT_ONCE - 1, max_rank))
    ).alias("rank")
    candidates = lookup_join(
        chunks.repartition(tasks, "customer_id", "first").select("customer_id", ranks),
        popularity,
        "rank",
    )
    return candidates.filter("product_id IS NOT NULL").select(
        "customer_id", "product_id", "share"
    )
