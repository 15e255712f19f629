import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    make_prose,
    read_sample_rows,
    add_conflicting_columns,
)
from tillhouse.llm import queries, repeats
from tillhouse.llm.repeats import remove_duplicate_passages
from tillhouse.llm.units import (
    Words,
    distinct_runs,
    normalise,
    paragraphs,
    sentences,
    soft_lines,
)


def run_remove_repeats(docs, *units, **options):
    rows = sorted(
        remove_duplicate_passages(
            docs.withColumn("original", F.col("text")), *units, **options
        ).collect()
    )
    for row in rows:
        assert row.text == (
            row.original and text_outside_spans(row.original, row.removed_spans)
        )
    return rows


def text_outside_spans(text, spans):
    bounds = [0, *(offset for span in spans for offset in span[:2]), len(text)]
    assert bounds == sorted(bounds)
    return "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def get_physical_plan(df):
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def extract_units(texts, *splitters):
    words = Words(texts)
    start_indices, end_indices = distinct_runs(words, splitters)
    columns = (
        words.rows[start_indices],
        words.starts[start_indices],
        words.ends[end_indices - 1],
        words.digests(start_indices, end_indices),
    )
    return np.column_stack(columns).tolist()


def test_units_are_batch_independent_and_digests_match_iff_normalised_texts_match():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_prose(n % 7, n) for n in range(1, 90)
    ]
    texts += ["Straße cafe\u0301", "STRASSE\u00a0 CAFÉ", "café straße"]
    splitters = (paragraphs, *queries.REPEAT_SETTINGS["units"])
    units = extract_units(texts, *splitters)
    assert units == [
        [row, *unit[1:]]
        for row, text in enumerate(texts)
        for unit in extract_units([text], *splitters)
    ]
    pairs = {
        (normalise(texts[row][start:end]), digest) for row, start, end, digest in units
    }
    assert (
        len(pairs)
        == len({normalised for normalised, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_short_sentences_merge_with_next_long_sentence_on_same_line():
    parts = [
        "Yes. No! This one is long enough to end a unit.",
        "And is this second one as long?",
        "So.",
        "Next line",
    ]
    text = "{} {} {}\n{}".format(*parts)
    assert [
        text[start:end] for _, start, end, _ in extract_units([text], sentences)
    ] == parts


def test_keeps_only_first_occurrence_of_each_line(spark, without_broadcasts):
    rng = random.Random(0)
    lines = [
        "Accept cookies",
        "  accept   COOKIES\r",
        "ａccept cookies",
        "",
        " ",
    ] * 20 + [f"🙂 {n}" for n in range(200)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(300)]
    seen, expected = {""}, []
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            if normalise(line) not in seen:
                expected[-1].append(line)
                seen.add(normalise(line))
    rows = run_remove_repeats(make_documents(spark, texts).repartition(5))
    assert [
        [line for line in row.text.split("\n") if line.strip()] for row in rows
    ] == expected


def test_removed_spans_record_original_offsets_and_retained_doc_id(spark):
    rows = run_remove_repeats(
        make_documents(
            spark, ["menu\nfirst", "é🙂\nMenu\nsecond\nfirst", "second\nsecond"]
        )
    )
    assert [row.text for row in rows] == ["menu\nfirst", "é🙂\nsecond\n", ""]
    assert [row.removed_spans for row in rows] == [
        [],
        [(3, 8, 0), (15, 20, 0)],
        [(0, 13, 1)],
    ]


def test_deduplicates_frequent_and_rare_lines_consistently_in_duplicate_rows(spark):
    docs = make_documents(spark, [f"menu\npair {n // 2}\nown {n}" for n in range(200)])
    rows = run_remove_repeats(docs.union(docs))
    retained_doc_ids = [
        [0] * (n > 0) + [n - 1] * (n % 2) for n in range(200) for _ in range(2)
    ]
    assert [row.text.count("\n") for row in rows] == [
        2 - len(ids) for ids in retained_doc_ids
    ]
    assert [[span.kept_in for span in row.removed_spans] for row in rows] == [
        ids[-1:] for ids in retained_doc_ids
    ]


def test_rank_takes_precedence_over_id_with_nulls_last(spark):
    docs = make_documents(spark, ["same"] * 4, source=[None, "2", "1", "1"])
    assert [row.text for row in run_remove_repeats(docs, rank=F.col("source"))] == [
        "",
        "",
        "same",
        "",
    ]


def test_paragraph_matching_ignores_line_wrapping(spark):
    rows = run_remove_repeats(
        make_documents(spark, ["a b\nc\n\nd", "a\nb c\n\nd\ne"]), [paragraphs]
    )
    assert rows[1].text == "d\ne"


def test_removes_inline_duplicates_and_keeps_short_common_phrases(spark):
    passage = make_prose(0, 56).replace("\n", " ")
    unique_texts = [make_prose(n, 24) for n in range(1, 7)]
    texts = [
        f"{unique_texts[0]} {passage}\nThank you.",
        f"{unique_texts[1]} {passage} {unique_texts[2]}",
        f"{unique_texts[3]}\n{passage}\n{unique_texts[4]}",
    ]
    rows = run_remove_repeats(
        make_documents(spark, [*texts, f"{unique_texts[5]}\nThank you."]),
        **queries.REPEAT_SETTINGS,
    )
    assert [row.text for row in rows] == [
        texts[0],
        f"{unique_texts[1]} {unique_texts[2]}",
        f"{unique_texts[3]}\n{unique_texts[4]}",
        rows[3].original,
    ]


def test_removes_short_lines_with_high_document_frequency(spark, without_broadcasts):
    banner = "This site uses cookies to count its visitors."
    unique_texts = [make_prose(n, 24) for n in range(12)]
    unchanged_texts = [f"{unique_texts[10]} {banner}", unique_texts[11] + "\nYes." * 12]
    texts = [*(f"{banner}\n{text}" for text in unique_texts[:10]), *unchanged_texts]
    rows = run_remove_repeats(make_documents(spark, texts), **queries.REPEAT_SETTINGS)
    assert [row.text for row in rows] == [
        texts[0],
        *unique_texts[1:10],
        *unchanged_texts,
    ]


def test_detects_unpunctuated_duplicates_regardless_of_wrapping_and_context(spark):
    rng = random.Random(0)
    passage = [f"shared{n}" for n in range(51)]
    contexts = [make_prose(n, 30 + n).split() for n in range(60)]
    doc_words = [
        [*words[: n % 29], *passage, *words[n % 29 :]]
        for n, words in enumerate(contexts)
    ]
    texts = [
        "".join(word + rng.choice("      \n\u00a0") for word in words)
        for words in doc_words
    ]
    first_row, *duplicate_rows, unique_row = run_remove_repeats(
        make_documents(spark, [*texts, make_prose(99, 500)]), **queries.REPEAT_SETTINGS
    )
    assert first_row.removed_spans == unique_row.removed_spans == []
    for row, words in zip(duplicate_rows, contexts[1:], strict=True):
        remaining_words = row.text.split()
        assert [word for word in remaining_words if word not in passage] == words
        assert not set(remaining_words) & set(passage[19:-19]) and [
            span.kept_in for span in row.removed_spans
        ] == [0]


def test_removes_entire_duplicate_passage(spark):
    passage = [f"shared{n}" for n in range(120)]
    contexts = [make_prose(n, 30 + n).split() for n in range(40)]
    copies = [passage, *(passage[n : 2 * n + 38] for n in range(1, 40))]
    texts = [
        " ".join([*contexts[n][: n % 29], *copy, *contexts[n][n % 29 :]])
        for n, copy in enumerate(copies)
    ]
    rows = run_remove_repeats(make_documents(spark, texts), **queries.REPEAT_SETTINGS)
    assert [row.text.split() for row in rows] == [texts[0].split(), *contexts[1:]]


def test_digests_are_shuffled_in_disjoint_batches(spark, monkeypatch):
    original_recurring = repeats._recurring
    batches = []

    def record_digests(units_df, *args):
        batches.append({row.digest for row in units_df.collect()})
        return original_recurring(units_df, *args)

    monkeypatch.setattr(repeats, "_recurring", record_digests)
    text = "\n".join(f"line {n}" for n in range(600))
    assert [
        row.text for row in run_remove_repeats(make_documents(spark, [text, text]))
    ] == [text, ""]
    assert (
        sum(map(len, batches)) == len(set().union(*batches)) == 600
        and max(map(len, batches)) < 200
    )


@pytest.fixture
def hashed_units(monkeypatch):
    """Record the output columns and physical plan of each ``_hash_units`` call."""
    original_hash_units = repeats._hash_units
    calls = []

    def record_call(*args):
        units_df = original_hash_units(*args)
        calls.append((units_df.columns, get_physical_plan(units_df)))
        return units_df

    monkeypatch.setattr(repeats, "_hash_units", record_call)
    return calls


def test_joins_texts_to_matches_and_spans_without_extra_shuffle(
    spark, without_broadcasts, hashed_units
):
    passage = make_prose(0, 60)
    tables_before = spark.sql("SHOW TABLES").collect()
    result = remove_duplicate_passages(
        make_documents(spark, [passage, passage]), **queries.REPEAT_SETTINGS
    )
    assert [row.text for row in sorted(result.collect())] == [passage, ""]
    assert [plan.count("Exchange") for _, plan in hashed_units] == [
        0,
        1,
    ] and "Exchange" not in get_physical_plan(result)
    assert all("text_hash" not in columns for columns, _ in hashed_units)
    assert spark.sql("SHOW TABLES").collect() == tables_before


@pytest.mark.parametrize("shared_id", [7, None])
def test_distinguishes_texts_with_same_id_and_treats_duplicate_rows_identically(
    spark, without_broadcasts, shared_id
):
    passage = make_prose(0, 60)
    unique_texts = [make_prose(n, 25 + n) for n in range(1, 3)]
    texts = [
        passage,
        f"{unique_texts[0]}\n{passage}",
        f"{unique_texts[0]}\n{passage}",
        f"{passage}\n{unique_texts[1]}",
        None,
        "",
    ]
    docs = make_documents(spark, texts, doc_id=[0, *[shared_id] * 5]).withColumn(
        "untyped", F.lit(None)
    )
    result = remove_duplicate_passages(
        add_conflicting_columns(docs, "doc", "count", "length"),
        **queries.REPEAT_SETTINGS,
    )
    expected = [
        passage,
        f"{unique_texts[0]}\n",
        f"{unique_texts[0]}\n",
        unique_texts[1],
        None,
        "",
    ]
    rows = result.select("text", "untyped", "length", "`a.b`").collect()
    assert Counter(rows) == Counter((text, None, "length", "a.b") for text in expected)


def test_two_pass_deduplication_handles_empty_corpus(spark):
    assert (
        remove_duplicate_passages(
            make_documents(spark, []), **queries.REPEAT_SETTINGS
        ).collect()
        == []
    )


def test_soft_lines_align_to_word_boundaries_without_gaps():
    text = f"{EDGE_CASE_TEXTS[5]} İß\u3000{make_prose(0, 400)} {EDGE_CASE_TEXTS[4]}"
    spans = [(start, end) for _, start, end, _ in extract_units([text], soft_lines)]
    word_spans = sorted(
        (len(text[:start].split()), len(text[:end].split())) for start, end in spans
    )
    assert all(text[start:end] == text[start:end].strip() for start, end in spans)
    assert all(end - start == 20 for start, end in word_spans)
    covered = sorted(
        {position for start, end in word_spans for position in range(start, end)}
    )
    assert covered == list(range(covered[0], covered[-1] + 1))
    assert covered[0] < 20 and covered[-1] >= len(text.split()) - 20


def test_soft_lines_trim_only_the_repetitive_edge_case_text(spark):
    *other_rows, repetitive_row = run_remove_repeats(
        make_documents(spark, EDGE_CASE_TEXTS), **queries.REPEAT_SETTINGS
    )
    assert [row.text for row in other_rows] == EDGE_CASE_TEXTS[:-1]
    assert 20 <= len(repetitive_row.text.split()) < 60


def test_repeated_word_run_is_trimmed_to_one_window(spark):
    # The word repetition is synthetic test data.
    texts = [f"again{n} " * (80 + n) + make_prose(n, 30) for n in range(20)]
    rows = run_remove_repeats(make_documents(spark, texts), **queries.REPEAT_SETTINGS)
    assert [row.text for row in rows] == [
        f"again{n} " * 20 + make_prose(n, 30) for n in range(20)
    ]


def test_edge_case_rows_without_duplicate_passages_are_unchanged(spark):
    docs = add_conflicting_columns(
        make_edge_case_documents(spark), "doc", "marks", "cut", "digest", "start"
    )
    result = remove_duplicate_passages(add_conflicting_columns(docs, "removed_spans"))
    assert result.filter(F.size("removed_spans") == 0).count() == docs.count()
    assert Counter(
        result.select(*(f"`{name}`" for name in docs.columns)).collect()
    ) == Counter(docs.collect())
    assert remove_duplicate_passages(docs.limit(0)).collect() == []


def test_null_ids_sort_last(spark):
    result = remove_duplicate_passages(
        make_documents(spark, ["shared\nown", "shared"], doc_id=[None, 9])
    )
    assert {row.doc_id: row.text for row in result.collect()} == {
        None: "own",
        9: "shared",
    }


def test_removes_duplicate_long_lines_from_sample_corpus(spark, sample_data):
    originals = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_data, "documents")
    }
    rows = queries.repeated_passages(spark, sample_data).collect()
    assert (
        len(rows) == len(originals)
        and 0 < sum(row.removed_chars > 0 for row in rows) < len(rows) / 2
    )
    for row in rows:
        assert row.text == text_outside_spans(originals[row.doc_id], row.removed_spans)
        assert all(span.kept_in <= row.doc_id for span in row.removed_spans)
    line_counts = Counter(
        normalise(line)
        for row in rows
        for line in row.text.split("\n")
        if len(line.split()) >= 20
    )
    assert max(line_counts.values()) == 1
