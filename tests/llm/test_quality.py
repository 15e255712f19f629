import math
import random
import re
import unicodedata
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_low_quality_text,
    make_edge_case_documents,
    make_prose,
    make_quality_labels,
    read_sample_rows,
    add_conflicting_columns,
)
from tillhouse.llm import queries, statistics
from tillhouse.llm.classifier import FourierFeatures, fit_quality_model, score_quality
from tillhouse.llm.rules import (
    QualityRule,
    apply_rules,
    binomial_tails,
    certify_cutoffs,
)
from tillhouse.llm.statistics import STATISTICS, add_text_statistics
from tillhouse.runtime import create_small_df


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def exact_binomial_tail(k, n, inverse_p):
    """Return the exact P(X <= k) for X ~ Binomial(n, 1 / inverse_p)."""
    coefficient, total = 1, 0
    for successes in range(k + 1):
        total = total * (inverse_p - 1) + coefficient
        coefficient = coefficient * (n - successes) // (successes + 1)
    return Fraction(total * (inverse_p - 1) ** (n - k), inverse_p**n)


def make_symbol_stats_df(spark, rows):
    """Build text statistics for 100-word documents from (doc_id, lang, n_symbols) rows."""
    counts_df = create_small_df(
        spark, rows, "doc_id bigint, lang string, n_symbols bigint"
    )
    return counts_df.withColumns(
        {
            name: F.lit(100 * (name == "n_words"))
            for name in STATISTICS
            if name != "n_symbols"
        }
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "a ", "b ", "#", "\n", "\r\n"], k=n % 60))
        for n in range(600)
    ]
    result = add_text_statistics(make_documents(spark, texts)).select(
        "doc_id", *STATISTICS[:5]
    )
    assert sorted(result.collect()) == [
        (n, *reference_counts(text)) for n, text in enumerate(texts)
    ]
    remaining_stats = (
        add_text_statistics(make_documents(spark, ["Él dijo dijo 42\n\nNO"]))
        .select(*STATISTICS[5:])
        .first()
    )
    assert remaining_stats.asDict() == {
        "n_lines": 2,
        "n_distinct_words": 4,
        "n_doubled_words": 1,
        "n_capitals": 3,
        "n_digits": 2,
    }


def test_only_ngrams_with_duplicate_hashes_are_materialised(spark, monkeypatch):
    monkeypatch.setattr(
        statistics,
        "_words_in_repeated_windows",
        lambda _, candidates: F.array_size(candidates),
    )
    docs = make_documents(
        spark, [make_prose(0, 500), f"a b c d e f {make_prose(1, 500)} a b c d e f"]
    )
    assert dict(
        add_text_statistics(docs).select("doc_id", "n_repeat_words").collect()
    ) == {0: None, 1: 4}


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda value: F.hash(value) % 2)
    texts = [
        make_prose(0, 200),
        f"a b c d e f {make_prose(1, 200)} a b c d e f",
        "ab c d e f a bc d e f",
    ]
    assert dict(
        add_text_statistics(make_documents(spark, texts))
        .select("doc_id", "n_repeat_words")
        .collect()
    ) == {0: 0, 1: 12, 2: 0}


def test_text_statistics_are_computed_per_row_for_edge_cases(spark):
    docs = add_conflicting_columns(
        make_edge_case_documents(spark),
        "words",
        "lines",
        "signs",
        "hashes",
        "by_hash",
        "counts",
    )
    rows = add_text_statistics(docs).collect()
    assert Counter(row[: len(docs.columns)] for row in rows) == Counter(
        map(tuple, docs.collect())
    )
    for row in rows:
        assert tuple(row[name] for name in STATISTICS[:5]) == reference_counts(row.text)
        assert row.n_capitals == sum(
            unicodedata.category(char) == "Lu" for char in row.text or ""
        )
        assert row.n_digits == len(re.findall("[0-9]", row.text or ""))


def test_binomial_tails_are_exact(spark):
    cases = [(0, 1), (0, 86), (3, 20), (2, 21), (21, 700), (40, 40), (4_900, 100_000)]
    tails_df = binomial_tails(
        create_small_df(spark, cases, "n_rejected bigint, n_good bigint"), 0.05
    )
    assert sorted(tails_df.collect()) == [
        (k, n, pytest.approx(exact_binomial_tail(k, n, 20), rel=1e-8))
        for k, n in sorted(cases)
    ]


def test_selects_strictest_certified_cutoff_per_stratum(spark, without_broadcasts):
    rng = random.Random(0)
    rules = [QualityRule("symbols", "n_symbols", "n_words", 5.12, 0.01)]
    strata = {
        "prose": (2_000, 2),
        "code": (2_000, 40),
        None: (500, 10),
        "rare": (60, 1),
    }
    samples = [
        (lang, int(rng.expovariate(1 / mean)))
        for lang, (size, mean) in strata.items()
        for _ in range(2 * size)
    ]
    rows = [(n, *row) for n, row in enumerate(samples)]
    stats_df = make_symbol_stats_df(spark, rows + rows[-120:])
    cutoffs = certify_cutoffs(
        stats_df,
        make_quality_labels(spark, [(n, 1) for n, *_ in rows[::2]]),
        rules=rules,
        levels=10,
    )

    expected = {}
    for lang in strata:
        symbol_counts = [count for _, row_lang, count in rows[::2] if row_lang == lang]
        for level in range(10):
            if exact_binomial_tail(
                sum(count > 512 >> level for count in symbol_counts),
                len(symbol_counts),
                20,
            ) > 0.05 / len(strata):
                break
            expected[lang] = level
    assert {row.stratum: row.level for row in cutoffs.collect()} == expected
    assert (
        "rare" not in expected and expected["prose"] > expected[None] > expected["code"]
    )

    held_out_df = apply_rules(stats_df.filter("doc_id % 2 = 1"), cutoffs, rules=rules)
    rejection_rates = dict(
        held_out_df.groupBy("lang").agg(F.avg((~F.col("kept")).cast("int"))).collect()
    )
    assert rejection_rates.pop("rare") == 0 and all(
        0 < rate <= 0.05 for rate in rejection_rates.values()
    )


def test_rules_handle_edge_case_rows(spark):
    docs = add_conflicting_columns(
        make_edge_case_documents(spark),
        "key",
        "cutoffs",
        "level",
        "quality",
        "kept",
        "N_WORDS",
    )
    labels = make_quality_labels(spark, [(None, 1), (100, 1), (100, 1), (101, None)])
    result = apply_rules(
        add_text_statistics(docs), certify_cutoffs(add_text_statistics(docs), labels)
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    rows = result.collect()
    assert [(row.key, row.cutoffs, row["a.b"]) for row in rows] == [
        ("key", "cutoffs", "a.b")
    ] * docs.count()
    assert Counter(row.doc_id for row in rows if row.kept) == {100: 2, 101: 2, None: 1}
    empty_df = add_text_statistics(docs.limit(0))
    assert (
        apply_rules(empty_df, certify_cutoffs(empty_df, labels.limit(0))).collect()
        == []
    )


def test_rules_on_sample_corpus(spark, sample_data):
    result = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_data).collect()
    }
    for doc in read_sample_rows(sample_data, "documents"):
        counts, row = reference_counts(doc["text"]), result[doc["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert row.kept == (not row.base_failed and not row.broken)
    labelled = (
        (label["quality"], result[label["doc_id"]])
        for label in read_sample_rows(sample_data, "labels")
    )
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] >= 10
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), 20_000, 1.5, 0)(
        pa.array(points.tolist())
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (
        np.abs(features @ features.T - np.exp(-squared_distances / (2 * 1.5**2))).max()
        < 0.03
    )


def test_classifier_learns_nonlinear_boundary_and_is_calibrated(spark, configure):
    rng = random.Random(0)
    rows = [(n, "en", rng.randrange(300)) for n in range(6_000)]
    labels = make_quality_labels(
        spark,
        [(n, int(rng.random() < (0.9 if 60 < s < 160 else 0.2))) for n, _, s in rows],
    )
    model = fit_quality_model(make_symbol_stats_df(spark, rows), labels)
    scores = score_quality(
        make_symbol_stats_df(spark, [(0, "en", 20), (1, "en", 105), (2, "en", 250)]),
        model,
    )
    assert [row.score for row in sorted(scores.collect())] == pytest.approx(
        [0.2, 0.9, 0.2], abs=0.07
    )
    assert (np.diff(model.curve[1]) >= 0).all()

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned_model = fit_quality_model(
        make_symbol_stats_df(spark, rows + rows[:50]).repartition(7), labels
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-6)


def test_classifier_separates_unseen_low_quality_text_from_prose(spark):
    stats_df = add_text_statistics(
        make_documents(
            spark,
            (
                make_low_quality_text(n) if n % 5 == 0 else make_prose(n, 30 + n)
                for n in range(400)
            ),
        )
    )
    model = fit_quality_model(
        stats_df,
        make_quality_labels(spark, [(n, int(n % 5 > 0)) for n in range(400) if n % 3]),
    )
    assert (
        score_quality(stats_df, model)
        .filter("predicted != int(doc_id % 5 > 0)")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("marks", "score"),
    [([(None, 0), (3, None)], 0.5), ([(100, 1)], 1), ([(3, 1), (3, 0)], 0)],
)
def test_classifier_handles_edge_case_rows_and_degenerate_labels(spark, marks, score):
    stats_df = add_text_statistics(
        add_conflicting_columns(
            make_edge_case_documents(spark), "score", "quality", "inputs", "fold"
        )
    )
    model = fit_quality_model(stats_df, make_quality_labels(spark, marks))
    scored_rows = (
        score_quality(stats_df, model).select("score", "predicted", "fold").collect()
    )
    assert scored_rows == [(score, int(score >= 0.5), "fold")] * stats_df.count()
    assert score_quality(stats_df.limit(0), model).collect() == []


def test_held_out_labels_are_predicted_without_leakage(spark, sample_data, tmp_path):
    result = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_data).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, row in result.items()
    )
    held_out = [
        label
        for label in read_sample_rows(sample_data, "labels")
        if result[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                result[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = spark.read.parquet(f"{sample_data}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rescored_rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert all(
        math.isclose(row.score, result[row.doc_id].score, abs_tol=1e-6)
        for row in rescored_rows
    )
