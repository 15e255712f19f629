"""Corpus-wide deduplication of repeated passages by hashing lines or paragraphs.

Texts are split into units, and each unit is normalised and hashed. Only digests and offsets are grouped
across the corpus to find each unit's earliest occurrence. Later occurrences are removed. Soft lines only
locate a passage approximately, so a second pass hashes every word window around the matches to find its boundaries.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import split_batches
from tillhouse.llm.frames import (
    drop_stashed_column,
    restore_columns,
    checkpoint_step,
    checkpoint_in_parts,
    checkpoint_result,
    stash_columns,
)
from tillhouse.llm.units import (
    Runs,
    Unit,
    Words,
    distinct_runs,
    lines,
    soft_lines,
    windows_around,
)
from tillhouse.operators.lookup import flag_matches
from tillhouse.operators.salting import is_skewed_key

_NULL_ID_SENTINEL = (1 << 63) - 1
_MAX_BATCH_BYTES = 1 << 20
# Shuffling all windows of a repetitive corpus in one pass would use several times the corpus size on disk.
_NUM_PASSES = 4
_LINE_END_PATTERN = re.compile(r"[^\S\n]*\n*")
_CLEANED_SCHEMA = (
    "text string, removed_spans array<struct<start: int, end: int, kept_in: bigint>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kept_in": pa.int64()})
)

_UnitFinder = Callable[[Words, pa.RecordBatch], Runs]


def remove_duplicate_passages(
    docs: DataFrame,
    units: Sequence[Unit] = (lines,),
    *,
    min_words: int = 1,
    boilerplate_docs: int | None = None,
    rank: Column | None = None,
) -> DataFrame:
    """Remove from ``text`` each unit that occurs earlier in the corpus, and add a ``removed_spans`` column.

    Each span has ``start`` and ``end``, zero-based code point offsets into the original text, and ``kept_in``,
    the id of the document with the earliest occurrence of its longest unit. The output text is exactly the
    original minus these spans. All rows and other columns are preserved, even if a text becomes empty.
    Null texts, empty texts and blank lines are unchanged. Rows with the same id, text and rank are treated
    as one document and get the same result.

    Args:
        units: The text units to hash. Besides ``lines``, ``sentences`` matches whole sentences embedded in other
            lines, and ``soft_lines`` matches any passage of 39 words or more, from its first word to its last.
        min_words: Minimum combined word count for adjacent duplicate units to be removed.
        boilerplate_docs: Whole lines that appear in at least this many documents are exempt from ``min_words``.
        rank: Numeric sort key for documents, lowest first, such as a crawl date or a negated quality score.
            Ties are broken by the smaller ``doc_id``, then the earlier offset. Null ranks and ids sort last.
    """
    rank_cols = (
        []
        if rank is None
        else [F.coalesce(rank.cast("double"), F.lit(float("inf"))).alias("rank")]
    )
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
        "doc_id"
    )
    # The document key is shuffled with every unit, so keep it as narrow as possible.
    has_unique_ids = docs.groupBy(doc_id).count().filter("count > 1").isEmpty()
    tiebreak_cols = [] if has_unique_ids else [F.hash("text").alias("text_hash")]
    rows = drop_stashed_column(
        stash_columns(
            docs, doc=F.struct(*rank_cols, doc_id, *tiebreak_cols), text="text"
        ),
        docs,
        "text",
    )
    if soft_lines in units:
        # Checkpoint because the texts are joined twice: to their matches and to their marks.
        rows = checkpoint_step(rows, "texts", bucket_by="doc")
    find_marks = partial(_mark_duplicates, rows, units, boilerplate_docs)
    marks_df = checkpoint_result(
        docs.sparkSession, find_marks, "marks", bucket_by="doc"
    )

    @F.arrow_udf(_CLEANED_SCHEMA)
    def remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
        flat_marks = np.column_stack(marks.flatten().flatten())
        marks_per_doc = np.split(
            flat_marks, np.cumsum(marks.value_lengths().fill_null(0))[:-1]
        )
        results = (
            _remove_marked_spans(text.as_py(), doc_marks.tolist(), min_words)
            for text, doc_marks in zip(texts, marks_per_doc, strict=True)
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed_spans": _SPANS_TYPE})
        )

    # Only send texts with marked duplicates to the Python UDF.
    marked_text = F.when(F.isnotnull("marks"), F.col("text"))
    result_df = rows.join(marks_df, "doc", "left").withColumn(
        "cut", remove_spans(marked_text, "marks")
    )
    output_cols = {
        "text": F.coalesce("cut.text", "text"),
        "removed_spans": F.col("cut.removed_spans"),
    }
    return restore_columns(result_df.withColumns(output_cols), docs, *output_cols)


def _mark_duplicates(
    rows: DataFrame, units: Sequence[Unit], boilerplate_docs: int | None
) -> DataFrame:
    """Return each ``doc`` that has duplicates, with sorted ``marks`` locating its units that also occur earlier."""
    texts = rows.select("doc", "text").dropna(subset="text")
    shared_units_df = checkpoint_in_parts(
        rows.sparkSession,
        lambda: _find_shared_units(texts, lambda words, _: distinct_runs(words, units)),
        "shared",
    )
    mark_cols = (
        "start",
        "length",
        "kept_in",
        F.col("boilerplate").cast("int").alias("boilerplate"),
    )
    duplicates_df = (
        _flag_boilerplate(shared_units_df, boilerplate_docs)
        .filter("later")
        .select("doc", *mark_cols)
    )
    if soft_lines in units:
        windows_df = checkpoint_in_parts(
            rows.sparkSession,
            lambda: _find_duplicate_windows(texts, shared_units_df),
            "windows",
        )
        duplicates_df = duplicates_df.union(
            windows_df.withColumn("boilerplate", F.lit(False)).select("doc", *mark_cols)
        )
    return _collect_per_document(duplicates_df, "marks")


def _collect_per_document(rows: DataFrame, output_col: str) -> DataFrame:
    """Collect the distinct rows of each ``doc`` into a sorted array of structs."""
    row_struct = F.struct(*rows.drop("doc").columns)
    # Repartition first: the rows are distributed by digest, so partial aggregation would produce short lists
    # that take more space than the raw rows.
    return (
        rows.repartition("doc")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(row_struct)).alias(output_col))
    )


def _flag_boilerplate(shared_units_df: DataFrame, min_docs: int | None) -> DataFrame:
    """Add ``boilerplate``: whether a unit is a whole line, both here and in at least ``min_docs`` documents overall."""
    if min_docs is None:
        return shared_units_df.withColumn("boilerplate", F.lit(False))
    doc_counts_df = (
        shared_units_df.filter("is_line")
        .groupBy("digest")
        .agg(F.count_distinct("doc").alias("n_docs"))
    )
    boilerplate_df = checkpoint_step(
        doc_counts_df.filter(F.col("n_docs") >= min_docs).select("digest"),
        "boilerplate",
    )
    return flag_matches(shared_units_df, boilerplate_df, "digest", "common").withColumn(
        "boilerplate", F.expr("is_line AND common")
    )


def _find_duplicate_windows(
    texts: DataFrame, shared_units_df: DataFrame
) -> list[DataFrame]:
    """Return, in parts, the word windows around shared units that duplicate an earlier window."""
    matches_df = _collect_per_document(
        shared_units_df.select("doc", "start", "length", "later"), "matches"
    )
    parts = _find_shared_units(texts.join(matches_df, "doc"), _windows_around_matches)
    return [
        part.filter("later").select("doc", "start", "length", "kept_in")
        for part in parts
    ]


def _windows_around_matches(words: Words, batch: pa.RecordBatch) -> Runs:
    starts, lengths, is_later = (
        field.to_numpy(zero_copy_only=False)
        for field in batch["matches"].flatten().flatten()
    )
    row_indices = np.repeat(
        np.arange(len(batch)), batch["matches"].value_lengths().to_numpy()
    )
    return windows_around(
        words,
        (
            words.places(row_indices, starts),
            words.places(row_indices, starts + lengths),
        ),
        is_later,
    )


def _find_shared_units(texts: DataFrame, find: _UnitFinder) -> list[DataFrame]:
    """Return the repeated units of the texts (see ``_recurring``), split into parts with disjoint digests."""
    units_df = checkpoint_step(_hash_units(texts, find), "units")
    doc_key_cols = texts.select("doc.*").columns
    is_skewed = is_skewed_key(units_df, ["digest"])
    return [
        _recurring(
            units_df.filter(F.pmod("digest", F.lit(_NUM_PASSES)) == pass_index),
            doc_key_cols,
            is_skewed,
        )
        for pass_index in range(_NUM_PASSES)
    ]


def _recurring(found: DataFrame, doc: Sequence[str], hot: Column) -> DataFrame:
    """Return repeated units with ``kept_in``, the document id of the earliest occurrence, and a ``later`` flag.

    Non-skewed digests are grouped in one shuffle. Rows with ``hot`` digests would overload a task, so they
    are never shuffled: their earliest positions are computed with partial aggregation and broadcast to them.
    """
    # An occurrence is later only if it starts after the earliest ends, so the earliest stays intact when repeats overlap.
    start_pos = F.struct(*doc, "start")
    end_pos = F.struct(*doc, F.expr("start + length AS start"))
    position_aggs = {"earliest": F.min(end_pos), "last": F.max(start_pos)}

    # Repartition explicitly: the window's own shuffle would include both structs as well as their source columns.
    partitioned_df = found.filter(~hot).repartition("digest")
    digest_window = Window.partitionBy("digest")
    non_skewed_df = partitioned_df.withColumns(
        {name: agg.over(digest_window) for name, agg in position_aggs.items()}
    )
    skewed_positions_df = (
        found.filter(hot)
        .groupBy("digest")
        .agg(*(agg.alias(name) for name, agg in position_aggs.items()))
    )
    repeated_df = non_skewed_df.unionByName(
        found.filter(hot).join(F.broadcast(skewed_positions_df), "digest")
    ).filter("last > earliest")
    output_cols = {
        "doc": F.struct(*doc),
        "later": start_pos > F.col("earliest"),
        "kept_in": F.col("earliest.doc_id"),
    }
    return repeated_df.withColumns(output_cols).drop(*doc, *position_aggs)


def _hash_units(texts: DataFrame, find: _UnitFinder) -> DataFrame:
    """Return one row per unit, with the fields of ``doc`` plus ``digest``, ``start``, ``length`` and ``is_line``.

    Lengths have low cardinality, so they compress far better than end offsets in shuffle files.
    """
    doc_key_schema = texts.select("doc.*").schema
    flattened_df = texts.select("doc.*", *texts.drop("doc").columns)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
            words = Words(batch["text"].to_pylist())
            start_indices, stop_indices = find(words, batch)
            doc_keys = batch.select(doc_key_schema.names).take(
                words.rows[start_indices]
            )
            starts = words.starts[start_indices].astype(np.int32)
            ends = words.ends[stop_indices - 1].astype(np.int32)
            columns = [
                words.digests(start_indices, stop_indices),
                starts,
                ends - starts,
                words.are_lines(start_indices, stop_indices),
            ]
            yield pa.record_batch(
                [*doc_keys.columns, *columns],
                [*doc_key_schema.names, "digest", "start", "length", "is_line"],
            )

    return flattened_df.mapInArrow(
        hash_batches,
        f"{doc_key_schema.toDDL()}, digest bigint, start int, length int, is_line boolean",
    )


def _merge_adjacent_marks(text: str | None, marks: list[list[int]]) -> list[dict]:
    """Merge overlapping or whitespace-separated marks into spans, each listing its ``boilerplate`` marks."""
    spans: list[dict] = []
    for mark in marks:
        start, length, kept_doc_id, is_boilerplate = mark
        end = start + length
        if not spans or text[spans[-1]["end"] : start].strip():
            spans.append({"start": start, "end": end, "boilerplate": []})
            max_length = 0
        if length > max_length:
            max_length, spans[-1]["kept_in"] = length, (
                None if kept_doc_id == _NULL_ID_SENTINEL else kept_doc_id
            )
        if is_boilerplate:
            spans[-1]["boilerplate"].append(mark)
        spans[-1]["end"] = max(spans[-1]["end"], end)
    return spans


def _remove_marked_spans(
    text: str | None, marks: list[list[int]], min_words: int
) -> dict:
    spans: list[dict] = []
    for candidate in _merge_adjacent_marks(text, marks):
        meets_min_words = (
            len(text[candidate["start"] : candidate["end"]].split(None, min_words))
            >= min_words
        )
        spans += (
            [candidate]
            if meets_min_words
            else _merge_adjacent_marks(text, candidate["boilerplate"])
        )

    retained_segments, offset = [], 0
    for span in spans:
        # Extend the span over preceding spaces and tabs, and over trailing line breaks if it starts a line.
        retained_segments.append(text[offset : span["start"]].rstrip(" \t"))
        span["start"] = offset + len(retained_segments[-1])
        if not span["start"] or text[span["start"] - 1] == "\n":
            span["end"] = _LINE_END_PATTERN.match(text, span["end"]).end()
        offset = span["end"]
    return {
        "text": "".join([*retained_segments, text[offset:]]) if spans else None,
        "removed_spans": spans,
    }
