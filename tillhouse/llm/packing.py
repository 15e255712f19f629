"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue, scheduled by deficit round-robin. In every round a queue is credited
with its quantum (its share of one sequence) and emits as many tokens as its credit allows. The
remainder carries over as its deficit. The number of tokens a queue has emitted can be computed
directly from the round number, so each task can derive the deficits from all earlier sequences and
partitions and position its own documents without waiting for other tasks.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.llm.batches import lengths_to_offsets, split_batches
from tillhouse.llm.frames import checkpoint_step, text_or_empty
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.runtime import create_small_df

_PIECES_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
# Credit is fixed-point, in units of 2^-16 tokens, so that deficits are exact integers.
_CREDIT_BITS = 16
# Positioning a piece is linear in the number of queues, so queues are scheduled in groups above this limit.
_FAN_OUT = 128


class DeficitRoundRobin:
    """Closed-form deficit round-robin scheduler for queues of known length.

    A queue whose quantum is below ``run_tokens`` accumulates credit over several rounds before taking a turn.
    """

    def __init__(
        self,
        totals: Sequence[int],
        weights: Sequence[float],
        round_tokens: int,
        run_tokens: int,
    ):
        shares = np.array(weights, float) / (sum(weights) or 1)
        quanta = np.maximum(1, np.rint(shares * (round_tokens << _CREDIT_BITS))).astype(
            np.int64
        )
        self._totals = np.array(totals, np.int64)
        self._periods = -(-(run_tokens << _CREDIT_BITS) // quanta)
        self.turn_credits = self._periods * quanta
        self._drained = _turn_index(self._totals, self.turn_credits) + 1

    def _sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``rounds`` rounds. The truncated bits are its deficit."""
        turns = np.minimum(rounds // self._periods[queue], self._drained[queue])
        return np.minimum(
            (turns * self.turn_credits[queue]) >> _CREDIT_BITS, self._totals[queue]
        )

    def positions(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map each token's queue and offset in that queue to its position in the interleaved stream."""
        rounds = (_turn_index(offsets, self.turn_credits[queues]) + 1) * self._periods[
            queues
        ] - 1
        positions = offsets.copy()
        for other in range(len(self._totals)):
            positions += self._sent(other, rounds + (other < queues)) * (
                other != queues
            )
        return positions


class HierarchicalRoundRobin:
    """Nested round-robin scheduler that supports any number of queues, each with its own deficit.

    The first ``direct`` queues are always scheduled at the top level. If the rest exceed ``_FAN_OUT``, they
    are interleaved in groups, and each group is scheduled as one queue with their combined tokens and weights.
    """

    def __init__(
        self,
        totals: Sequence[int],
        weights: Sequence[float],
        round_tokens: int,
        run_tokens: int,
        direct: int = 0,
    ):
        group_size = 1
        while group_size * _FAN_OUT < len(totals) - direct:
            group_size *= _FAN_OUT
        self._bounds = np.array(
            [*range(direct), *range(direct, len(totals), group_size), len(totals)]
        )
        groups = [slice(*bounds) for bounds in pairwise(self._bounds)]
        group_weights = [sum(weights[group]) for group in groups]
        self._rotation = DeficitRoundRobin(
            [sum(totals[group]) for group in groups],
            group_weights,
            round_tokens,
            run_tokens,
        )
        self._inner = {
            group_id: HierarchicalRoundRobin(
                totals[group],
                weights[group],
                max(1, round(round_tokens * weight / sum(group_weights))),
                run_tokens,
            )
            for group_id, (group, weight) in enumerate(
                zip(groups, group_weights, strict=True)
            )
            if group.stop - group.start > 1
        }

    def scatter(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split queue intervals into turns, returning each part's interval index, interleaved position and length."""
        groups = self._bounds.searchsorted(queues, "right") - 1
        direct_indices = np.flatnonzero(~np.isin(groups, list(self._inner)))
        parts = [(direct_indices, starts[direct_indices], lengths[direct_indices])]
        for group_id in self._inner.keys() & groups.tolist():
            indices = np.flatnonzero(groups == group_id)
            interval_ids, *spans = self._inner[group_id].scatter(
                queues[indices] - self._bounds[group_id],
                starts[indices],
                lengths[indices],
            )
            parts.append((indices[interval_ids], *spans))
        all_parts = np.concatenate(parts, axis=1)
        interval_ids, starts, lengths = all_parts[
            :, all_parts[0].argsort(kind="stable")
        ]
        part_ids, offsets, lengths = _split_at_turn_boundaries(
            starts, lengths, self._rotation.turn_credits[groups[interval_ids]]
        )
        return (
            interval_ids[part_ids],
            self._rotation.positions(groups[interval_ids[part_ids]], offsets),
            lengths,
        )


def pack(
    docs: DataFrame,
    encoder: TextEncoder,
    *,
    end_id: int,
    sequence_tokens: int = 2048,
    weights: Mapping[str, float] | None = None,
    run_tokens: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into pieces assigned to numbered sequences.

    Each piece has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in the document,
    its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32 bytes.
    Every token belongs to exactly one piece, and all sequences except the last are full. Document order
    within a queue is determined by ``seed`` and does not depend on the partitioning of ``docs``.

    Null or empty text produces only ``end_id``, and long documents span as many sequences as needed.
    Rows with null or duplicate ids are packed normally. Other columns are ignored, and empty input
    gives an empty result.

    Args:
        weights: Target mixture weights by source. Unlisted sources default to their share of the
            corpus's tokens, so if no weights are given, all queues finish together. When a queue is
            exhausted, its share is redistributed proportionally among the others.
        run_tokens: Minimum number of tokens a queue emits per turn, to avoid fragmenting small sources.
            Every source, including null, gets its own queue regardless of the number of sources.
    """
    if not 0 < run_tokens <= sequence_tokens or any(
        weight <= 0 for weight in (weights or {}).values()
    ):
        raise ConfigurationError(
            "Packing needs positive weights, and runs no longer than a sequence."
        )
    stored_as = np.dtype("<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4")
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "source", "ids"), 1
    )
    tokenized = checkpoint_step(
        _tokenize(docs, encoder, end_id, stored_as).withColumn("draw", sort_key),
        "tokens",
    )
    queued, totals, queue_weights = _assign_queues(tokenized, weights or {})
    mixer = HierarchicalRoundRobin(
        totals,
        queue_weights,
        sequence_tokens,
        run_tokens,
        direct=min(len(totals), 1 + len(weights or {})),
    )
    return _add_queue_offsets(queued).mapInArrow(
        partial(_assign_sequence_positions, mixer, sequence_tokens, stored_as),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` (encoded as in ``pack``), ``n_tokens`` and piece ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize(
    docs: DataFrame, encoder: TextEncoder, end_id: int, stored_as: np.dtype
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_bytes = np.array([end_id], stored_as).tobytes()
        for batch in split_batches(batches, "text"):
            ids = [
                encoder(text).astype(stored_as).tobytes() + end_bytes
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "ids", pa.array(ids, pa.binary())
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        text_or_empty().alias("text"),
    )
    tokenized = texts.mapInArrow(
        tokenize_batches, "doc_id bigint, source string, ids binary"
    )
    return tokenized.withColumn(
        "doc_tokens", F.expr(f"length(ids) DIV {stored_as.itemsize}")
    )


def _assign_queues(
    tokenized: DataFrame, weights: Mapping[str, float]
) -> tuple[DataFrame, list[int], list[float]]:
    """Return the rows with a ``queue`` column, plus each queue's token count and weight.

    The null source comes first, followed by the sources listed in ``weights``.
    """
    token_counts = dict(tokenized.groupBy("source").agg(F.sum("doc_tokens")).collect())
    total = sum(token_counts.values())
    sources = sorted(
        token_counts.keys() - {None},
        key=lambda name: (name not in weights, -token_counts[name], name),
    )
    totals = {name: token_counts.get(name, 0) for name in (None, *sources)}
    queue_lookup = create_small_df(
        tokenized.sparkSession, enumerate(sources, 1), "queue bigint, source string"
    )
    queued = tokenized.join(F.broadcast(queue_lookup), "source", "left").withColumn(
        "queue", F.zeroifnull("queue")
    )
    return (
        queued,
        list(totals.values()),
        [weights.get(name, size / (total or 1)) for name, size in totals.items()],
    )


def _add_queue_offsets(tokenized: DataFrame) -> DataFrame:
    """Add ``ahead``, each document's token offset in its queue. Queues are split by hash range to spread them across all tasks."""
    min_ranges = 4 * int(
        tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_ranges = tokenized.withColumn(
        "stretch", F.shiftright("draw", 63 - min_ranges.bit_length())
    )

    def sum_preceding_tokens(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("doc_tokens").over(window))

    range_sizes = with_ranges.groupBy("queue", "stretch").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    range_offsets = checkpoint_step(
        range_sizes.select(
            "queue",
            "stretch",
            sum_preceding_tokens(["queue"], "stretch").alias("first"),
        ),
        "stretches",
    )
    queue_offset = F.col("first") + sum_preceding_tokens(["queue", "stretch"], "draw")
    joined = with_ranges.join(range_offsets, ["queue", "stretch"])
    return joined.select(
        "doc_id", "source", "doc_tokens", "queue", queue_offset.alias("ahead"), "ids"
    )


def _assign_sequence_positions(
    mixer: HierarchicalRoundRobin,
    sequence_tokens: int,
    stored_as: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        queues, queue_offsets, doc_lengths = (
            batch[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
        )
        row_indices, positions, lengths = mixer.scatter(
            queues, queue_offsets, doc_lengths
        )

        # Merge contiguous parts of the same document into one piece, then split at sequence boundaries.
        breaks = (np.diff(row_indices) != 0) | (np.diff(positions) != lengths[:-1])
        run_starts = np.flatnonzero(np.concatenate([[True], breaks]))
        sequence_credits = np.full(len(run_starts), sequence_tokens << _CREDIT_BITS)
        run_ids, positions, lengths = _split_at_turn_boundaries(
            positions[run_starts],
            np.add.reduceat(lengths, run_starts),
            sequence_credits,
        )
        row_indices, piece_offsets = row_indices[run_starts][
            run_ids
        ], lengths_to_offsets(lengths)

        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), stored_as).astype("<u4")
        buffers = [
            None,
            pa.py_buffer((4 * piece_offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        pieces = {
            name: batch[name].take(row_indices)
            for name in ("doc_id", "source", "doc_tokens")
        }
        pieces["start"], pieces["length"] = (
            piece_offsets[:-1] - lengths_to_offsets(doc_lengths)[row_indices],
            lengths,
        )
        pieces["sequence_id"], pieces["offset"] = np.divmod(positions, sequence_tokens)
        yield pa.record_batch(
            {
                **pieces,
                "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
            }
        )


def _turn_index(offsets: np.ndarray, credits: np.ndarray) -> np.ndarray:
    """Return the zero-based turn that emits the token at each offset, given the credit per turn."""
    return (((offsets + 1) << _CREDIT_BITS) - 1) // credits


def _split_at_turn_boundaries(
    starts: np.ndarray, lengths: np.ndarray, credits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split token intervals at turn boundaries, returning each part's interval index, start and length."""
    ends = starts + lengths
    first_turns = _turn_index(starts, credits)
    turn_counts = _turn_index(ends - 1, credits) - first_turns + 1
    interval_ids = np.repeat(np.arange(len(starts)), turn_counts)
    turns = (
        np.arange(len(interval_ids))
        + (first_turns - lengths_to_offsets(turn_counts)[:-1])[interval_ids]
    )
    part_starts = np.maximum(
        starts[interval_ids], (turns * credits[interval_ids]) >> _CREDIT_BITS
    )
    return (
        interval_ids,
        part_starts,
        np.minimum(
            ends[interval_ids], ((turns + 1) * credits[interval_ids]) >> _CREDIT_BITS
        )
        - part_starts,
    )
