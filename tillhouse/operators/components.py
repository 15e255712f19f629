"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020),
with a seeded hash in place of random numbers so that task retries are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import fits_broadcast, materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Label every linked ``node`` with its ``component``, the smallest node id in that component.

    ``df`` is a two-column edge list; direction, duplicate edges and self-loops are ignored. Each
    iteration merges every node into the neighbour, or itself, with the lowest hash. This removes a
    constant fraction of the nodes on average, so even a long chain takes a logarithmic number of
    iterations, each on a smaller graph. The first iteration ranks by node id, which contracts a
    star centred on its smallest node in one step. Adjacency lists are never collected.
    """
    edges_df = _distinct_edges(df.toDF("a", "b"))
    mappings = []
    while not edges_df.isEmpty():
        mapping_df = materialize(
            _min_neighbours(edges_df, seed=len(mappings)), "merges"
        )
        mappings.append(mapping_df)
        relabelled_df = lookup_join(
            edges_df, mapping_df.toDF("a", "new_a"), "a", spread_by="b"
        )
        relabelled_df = lookup_join(
            relabelled_df,
            mapping_df.toDF("b", "new_b"),
            "b",
            skew_of=edges_df,
            spread_by="a",
        )
        edges_df = _distinct_edges(relabelled_df.selectExpr("new_a AS a", "new_b AS b"))
    if not mappings:
        return edges_df.toDF("node", "component")

    roots_df, *later_mappings = mappings
    for mapping_df in later_mappings:
        joined_df = lookup_join(
            roots_df, mapping_df.toDF("root", "next"), "root", spread_by="node"
        )
        roots_df = joined_df.selectExpr("node", "coalesce(next, root) AS root")
        # Broadcast joins are pipelined within one stage, so materialize only after a shuffle or the last join.
        if mapping_df is later_mappings[-1] or not fits_broadcast(mapping_df):
            roots_df = materialize(roots_df, "roots")
    components_df = roots_df.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots_df, components_df, "root", spread_by="node").select(
        "node", "component"
    )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    undirected_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected_df.distinct(), "edges")


def _min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    ranks = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in ("a", "b")
    }
    endpoints = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))
        for endpoint, rank in ranks.items()
    ]
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("root"))
