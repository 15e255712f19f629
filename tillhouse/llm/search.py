"""Exact top-k search by inner product, with each query's k-th score found by histogram selection.

Each tile pairs a block of queries with a block of candidates. A pass scores every tile and sums the
histograms per query, narrowing the query's score range to the bin that contains its k-th score. Once the
bin width is 1, a final pass selects candidates at or above that score. Scores are recomputed in each pass
instead of being stored, sorted or shuffled. They are integers, so passes and retries are deterministic.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.llm.frames import checkpoint_step

# Maps a query row and a candidate block's ids and scores to the key and value arrays for that query.
_TileReducer = Callable[[dict, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_QUERY_BATCH_SIZE = 128


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null for a null vector or any null or non-finite x."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    bins: int = 1024,
    block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates with the
    query's own id are excluded, and ties are always broken by ascending id. Rows with a null id, vector
    or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    queries, n_queries, query_norm = _prepare_vectors(queries)
    candidates, n_candidates, candidate_norm = _prepare_vectors(candidates)
    score_bound = math.ceil(query_norm * candidate_norm * 1.001) + 1
    if k < 1 or bins < 2 or score_bound >= 1 << 62:
        raise ConfigurationError(
            "A search needs k >= 1, two bins or more, and scores that fit 62 bits."
        )
    grid = [
        max(1, math.ceil(count / block_rows)) for count in (n_queries, n_candidates)
    ]
    # Below 2^53, float64 represents every partial sum exactly and multiplies much faster than int64.
    scan = partial(
        _scan_tiles,
        candidates=candidates,
        grid=grid,
        dtype=np.float64 if score_bound < 1 << 53 else np.int64,
    )

    # Invariant: a query's k-th score is the ``wanted``-th highest in its range, which starts at ``low``.
    ranges = queries.withColumns(
        {"low": F.lit(-score_bound).cast("bigint"), "wanted": F.lit(k).cast("bigint")}
    )
    widths = [1]
    while widths[-1] * bins <= 2 * score_bound:
        widths.append(widths[-1] * bins)
    for width in reversed(widths):
        histograms = scan(ranges, partial(_histogram, width, bins)).toDF(
            "vec_id", "bin", "hits"
        )
        ranges = checkpoint_step(
            _narrow_score_ranges(ranges, histograms, width), "score-ranges"
        )

    top_candidates = scan(ranges, _select_top_candidates).toDF(
        "query_id", "vec_id", "score"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int, float]:
    """Drop invalid rows and deduplicate by id, returning the vectors, their count and their maximum norm."""
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    vectors = checkpoint_step(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_norm = vectors.agg(F.count("*"), F.sqrt(F.max(squared_norm))).first()
    return vectors, count, max_norm or 0.0


def _scan_tiles(
    queries: DataFrame,
    report: _TileReducer,
    candidates: DataFrame,
    grid: list[int],
    dtype: type,
) -> DataFrame:
    """Score all queries against all candidates, applying the ``report`` reducer per query and candidate block."""

    def scan_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        dimensions = max(
            pc.max(pc.list_value_length(block["vector"])).as_py() or 0
            for block in (query_block, candidate_block)
        )
        query_matrix, candidate_matrix = (
            _to_matrix(block["vector"], dimensions, dtype)
            for block in (query_block, candidate_block)
        )
        query_rows = query_block.drop_columns("vector").to_pylist()
        ids = candidate_block["vec_id"].to_numpy()
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            for query, scores in zip(
                query_rows[batch_slice],
                (query_matrix[batch_slice] @ candidate_matrix.T).astype(np.int64),
                strict=True,
            ):
                is_eligible = (scores >= query["low"]) & (ids != query["vec_id"])
                keys, values = report(query, ids[is_eligible], scores[is_eligible])
                results.append(
                    np.stack([np.full(len(keys), query["vec_id"]), keys, values])
                )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query", "key", "value"]
        )

    block_ids = [F.pmod(F.hash("vec_id"), F.lit(n_blocks)) for n_blocks in grid]
    all_block_ids = [
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))) for n_blocks in grid
    ]
    query_groups = queries.select(
        "*", block_ids[0].alias("row"), all_block_ids[1].alias("column")
    ).groupBy("row", "column")
    candidate_groups = candidates.select(
        "*", all_block_ids[0].alias("row"), block_ids[1].alias("column")
    ).groupBy("row", "column")
    return query_groups.cogroup(candidate_groups).applyInArrow(
        scan_tile, "query bigint, key bigint, value bigint"
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), dtype)
    value_mask = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _histogram(
    width: int, bins: int, query: dict, _: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's top ``wanted`` non-empty bins and their counts. The k-th score cannot be in a lower bin."""
    bin_indices = (scores - query["low"]) // width
    counts = np.bincount(bin_indices[bin_indices < bins])
    top_bins = np.flatnonzero(counts)[-query["wanted"] :]
    return top_bins, counts[top_bins]


def _narrow_score_ranges(
    ranges: DataFrame, histograms: DataFrame, width: int
) -> DataFrame:
    """Narrow each range to the lowest bin that has fewer than ``wanted`` scores above it."""
    bin_counts = histograms.groupBy("vec_id", "bin").agg(F.sum("hits").alias("hits"))
    hits_above = F.sum("hits").over(
        Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    ) - F.col("hits")
    candidate_bins = bin_counts.withColumn("above", hits_above).join(
        ranges.select("vec_id", "wanted"), "vec_id"
    )
    lowest_bin_aggs = F.min("bin").alias("bin"), F.max("above").alias("above")
    selected_bins = (
        candidate_bins.filter("above < wanted").groupBy("vec_id").agg(*lowest_bin_aggs)
    )
    updated_cols = {
        "low": F.col("low") + F.col("bin") * width,
        "wanted": F.col("wanted") - F.col("above"),
    }
    return (
        ranges.join(selected_bins, "vec_id")
        .withColumns(updated_cols)
        .select(*ranges.columns)
    )


def _select_top_candidates(
    query: dict, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select all candidates above the k-th score, plus up to ``wanted`` tied candidates with the smallest ids."""
    tied_indices = np.flatnonzero(scores == query["low"])
    top_indices = np.concatenate(
        [
            np.flatnonzero(scores > query["low"]),
            tied_indices[np.argsort(ids[tied_indices])[: query["wanted"]]],
        ]
    )
    return ids[top_indices], scores[top_indices]
