"""Near-duplicate detection using MinHash LSH for candidates and exact Jaccard similarity for verification.

Any two documents that share a band and meet the similarity threshold end up in the same connected
component, without materialising the candidate pairs of each bucket:

1. Deduplicate documents with identical shingle sets into a single node.
2. Pick each bucket's most central node as its pivot, and merge buckets with the same pivot into a star.
3. Compare each member with its pivot. This connects large near-duplicate clusters in linear time.
4. In stars that still span multiple components, prune members whose component shares too few shingles
   with other components to match. This removes documents that only quote a common passage.
5. Compare the remaining members exhaustively in tiles (bounded-size block pairs), emitting only new edges.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import lengths_to_offsets, split_batches
from tillhouse.llm.frames import (
    restore_columns,
    prefilter_by_bitmap,
    checkpoint_step,
    checkpoint_result,
    stash_columns,
    text_or_empty,
)
from tillhouse.llm.minhash import CirculantMinHash, bands_needed, shingle_set
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.salting import SALT_COLUMN, salt_hot_keys

# Per-document overhead, measured in shingles. Limits the number of very short documents in a tile.
_ROW_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH tuning parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity of two shingle sets for a match, as a percentage.
        miss: Probability that a pair exactly at the threshold shares no band. Drops steeply above the threshold.
        band_rows: Signature values per band. Higher values give fewer false positives but need more bands.
        block_shingles: Target size, in shingles, of each of a tile's two blocks. Affects memory use, not results.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-6
    band_rows: int = 6
    block_shingles: int = 1 << 18
    seed: int = 0


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that document.
    Text that is null or has no words has no shingles and never matches. Rows with a null id are skipped,
    and duplicate ids resolve to the row with the smallest text hash. Other columns are ignored, and
    empty input gives an empty result.
    """
    return checkpoint_result(
        docs.sparkSession,
        lambda: _build_duplicate_groups(docs, similarity).drop("text_hash"),
        "near-duplicates",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, plus rows with a null id. All columns are preserved."""
    representatives = checkpoint_result(
        docs.sparkSession,
        lambda: _build_duplicate_groups(docs, similarity).filter("kept"),
        "kept",
    )
    return restore_columns(
        _select_representative_rows(_with_document_keys(docs), representatives), docs
    ).union(docs.filter(F.isnull("doc_id")))


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signatures = checkpoint_step(_compute_signatures(docs, similarity), "signatures")
    unique_docs = checkpoint_step(
        _first_row_per_key(signatures.drop("bands"), ["doc_id"], "text_hash"),
        "documents",
    )
    nodes = checkpoint_step(
        _first_row_per_key(unique_docs.filter("n_shingles > 0"), ["digest"], "doc_id"),
        "nodes",
    )

    stars = _build_candidate_stars(signatures, nodes)
    candidate_nodes = nodes.join(
        stars.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"
    )
    prefiltered = prefilter_by_bitmap(
        _with_document_keys(docs), stars.select(F.col("node").alias("doc_id"))
    )
    texts = checkpoint_step(
        _select_representative_rows(prefiltered, candidate_nodes).select(
            F.col("doc_id").alias("node"), "text"
        ),
        "star-texts",
    )

    pivot_candidates = stars.withColumns(
        {"component": F.col("node"), "probes": F.col("node") == F.col("pivot")}
    )
    components = checkpoint_step(
        connected_components(_confirm(pivot_candidates, texts, similarity)), "groups"
    )
    new_edges = _confirm(
        _prune_by_overlap_bound(
            _find_cross_group_members(stars, components), texts, similarity
        ),
        texts,
        similarity,
    )
    if not new_edges.isEmpty():
        components = checkpoint_step(
            connected_components(components.union(new_edges)), "groups"
        )

    members = lookup_join(
        unique_docs,
        nodes.select("digest", F.col("doc_id").alias("node")),
        "digest",
        spread_by="doc_id",
    )
    labelled = lookup_join(
        checkpoint_step(members.drop("digest"), "members"),
        components,
        "node",
        spread_by="doc_id",
    )
    component = F.coalesce("component", "node", "doc_id")
    output_cols = component.alias("component_id"), (component == F.col("doc_id")).alias(
        "kept"
    )
    return labelled.select("doc_id", "text_hash", "n_shingles", *output_cols)


def _with_document_keys(docs: DataFrame) -> DataFrame:
    text = text_or_empty().cast("binary")
    return stash_columns(
        docs,
        doc_id=F.col("doc_id").cast("bigint"),
        text_hash=F.xxhash64(text),
        text=text,
    )


def _first_row_per_key(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Return the first row per key. Spark also applies the limit before the shuffle, so hot keys don't cause skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def _select_representative_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one row for each document in ``wanted``, matched on id and text hash."""
    keys = ["doc_id", "text_hash"]
    return _first_row_per_key(
        rows.join(wanted.select(keys), keys, "left_semi"), keys, "text_hash"
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    num_bands = bands_needed(
        similarity.percent / 100, similarity.band_rows, similarity.miss
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(num_bands, similarity.band_rows, similarity.seed)
        for batch in split_batches(batches, "text"):
            shingle_sets = [
                shingle_set(text, similarity.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            columns = {name: batch[name] for name in ("doc_id", "text_hash")}
            columns["n_shingles"] = pa.array(map(len, shingle_sets), pa.int64())
            columns["digest"] = pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            )
            columns["bands"] = pa.array(
                map(hasher.band_keys, shingle_sets), pa.list_(pa.int64())
            )
            yield pa.record_batch(columns)

    keyed_docs = (
        _with_document_keys(docs)
        .select("doc_id", "text_hash", "text")
        .dropna(subset="doc_id")
    )
    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, bands array<bigint>"
    return keyed_docs.mapInArrow(hash_batches, schema)


def _build_candidate_stars(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``node`` in its buckets, including itself.

    A node's centrality is the total size of its shared buckets. In a cluster of edited copies, the one
    closest to the original is therefore the pivot of almost every bucket, so each member has few pivots.
    """
    bucket = F.explode("bands").alias("bucket")
    entries = _select_representative_rows(signatures, nodes).select(
        F.col("doc_id").alias("node"), bucket
    )
    shared_buckets = checkpoint_step(
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1"),
        "buckets",
    )
    entries, shared_buckets = salt_hot_keys(
        entries,
        shared_buckets,
        ["bucket"],
        skew_of=signatures.select(bucket),
        spread_by="node",
    )
    collisions = entries.join(shared_buckets, ["bucket", SALT_COLUMN]).drop(SALT_COLUMN)
    collisions = checkpoint_step(
        collisions.withColumn(
            "centrality", F.sum("crowd").over(Window.partitionBy("node"))
        ),
        "meetings",
    )

    pivots = collisions.groupBy("bucket").agg(
        F.min(F.struct(-F.col("centrality"), "node"))["node"].alias("pivot")
    )
    stars = (
        lookup_join(collisions, pivots, "bucket", spread_by="node")
        .select("pivot", "node")
        .distinct()
    )
    return checkpoint_step(
        stars.join(nodes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"),
        "stars",
    )


def _find_cross_group_members(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of stars that span multiple components, marking those outside each star's largest as probes."""
    members = stars.filter("node != pivot").join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    component_sizes = members.groupBy("pivot", "component").agg(
        F.sum("n_shingles").alias("weight")
    )
    largest = F.max(F.struct("weight", "component"))["component"]
    largest_by_pivot = component_sizes.groupBy("pivot").agg(
        F.when(F.count("*") > 1, largest).alias("largest")
    )
    candidates = lookup_join(
        members, largest_by_pivot, "pivot", skew_of=stars, spread_by="node"
    ).dropna(subset="largest")
    return checkpoint_step(
        candidates.withColumn("probes", F.col("component") != F.col("largest")).drop(
            "largest"
        ),
        "contested",
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter out members that cannot match a document in another component.

    A match must contain at least ``percent`` percent of the member's shingles. That overlap is bounded
    by the number of shingles the member's component shares with all other components combined.
    """

    def union_component_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            # Near-duplicates share most shingles, so merge each component's sets map-side to reduce the shuffle.
            sets_by_component = defaultdict(list)
            for component, text in zip(
                batch["component"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                sets_by_component[component].append(
                    shingle_set(text, similarity.shingle_words).view(np.int64)
                )
            unions = pa.array(
                (
                    np.unique(np.concatenate(sets))
                    for sets in sets_by_component.values()
                ),
                pa.list_(pa.int64()),
            )
            yield pa.record_batch({"component": list(sets_by_component), "set": unions})

    member_texts = texts.join(members.select("node", "component").distinct(), "node")
    shingle_sets = member_texts.mapInArrow(
        union_component_shingles, "component bigint, set array<bigint>"
    )
    component_shingles = shingle_sets.select(
        "component", F.explode("set").alias("shingle")
    ).distinct()
    exclusive_shingles = (
        component_shingles.groupBy("shingle")
        .agg(F.when(F.count("*") == 1, F.min("component")).alias("component"))
        .dropna()
    )
    count_deltas = component_shingles.select("component", F.lit(1).alias("n")).union(
        exclusive_shingles.select("component", F.lit(-1))
    )
    shared_counts = checkpoint_step(
        count_deltas.groupBy("component").agg(F.sum("n").alias("common")),
        "common-shingles",
    )
    can_match = 100 * F.col("common") >= similarity.percent * F.col("n_shingles")
    return checkpoint_step(
        lookup_join(members, shared_counts, "component", spread_by="node")
        .filter(can_match)
        .drop("common"),
        "in-reach",
    )


def _confirm(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each star's probes with all of its members and return the verified edges between components.

    Probes are hashed into a star's first blocks and other members into the rest. Each probe block is
    paired with every later block to form a tile, which avoids comparing two blocks that have no probes.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _merge_tile_components(tile, similarity)

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("n_shingles") + _ROW_WEIGHT))
        return F.least(
            F.ceil(F.zeroifnull(weight) / similarity.block_shingles),
            F.count_if(condition),
        )

    is_probe = F.col("probes")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    block_counts = members.groupBy("pivot").agg(
        count_blocks(is_probe).alias("probe_blocks"),
        F.greatest(count_blocks(~is_probe), F.lit(1)).alias("other_blocks"),
    )
    candidates = (
        lookup_join(members, block_counts, "pivot", spread_by="node")
        .filter(probe_blocks > 0)
        .join(texts, "node")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, other_blocks)
    )
    partner_blocks = F.array_remove(
        F.sequence(
            F.lit(0), probe_blocks + F.when(is_probe, other_blocks).otherwise(0) - 1
        ),
        block,
    )
    paired = candidates.withColumn("partner", F.explode(partner_blocks))
    tile_keys = F.least(block, F.col("partner")).alias("first"), F.greatest(
        block, F.col("partner")
    ).alias("second")
    tiles = paired.select(
        "pivot",
        *tile_keys,
        "component",
        "text",
        (block < F.col("partner")).alias("probes")
    )
    return checkpoint_step(
        tiles.groupBy("pivot", "first", "second").applyInArrow(
            find_edges, "a bigint, b bigint"
        ),
        "links",
    )


def _merge_tile_components(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge matching components in a tile, returning an edge between each and the smallest id it is connected to."""
    shingle_sets = [
        shingle_set(text, similarity.shingle_words) for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    components = tile["component"].to_numpy()
    labels = components.copy()
    probe_mask = np.zeros(len(vocabulary), np.int64)
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        if (labels == labels[0]).all():
            break
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        probe_mask[probe_codes] = 1
        overlaps = np.add.reduceat(probe_mask[codes], offsets[:-1])
        probe_mask[probe_codes] = 0
        matched_labels = labels[
            100 * overlaps >= similarity.percent * (sizes + sizes[probe] - overlaps)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    changed = labels != components
    return pa.table({"a": labels[changed], "b": components[changed]})
