import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    make_prose,
    run_corpus_sql,
    add_conflicting_columns,
)
from tillhouse.definitions import load_sql_definition
from tillhouse.llm import near_duplicates, queries
from tillhouse.llm.minhash import CirculantMinHash, bands_needed, shingle_set
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_groups(texts, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
            if words
        }

    shingle_sets, groups = list(map(get_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and groups[a] != groups[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id in range(len(texts))
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def test_signature_matches_minima_of_circularly_shifted_permutation():
    hasher = CirculantMinHash(4, 3, seed=1)
    shingles = shingle_set(make_prose(0, 3_000).encode(), 5)
    indices = hasher.scatter[shingles % np.uint64(len(hasher.scatter))]
    assert hasher.signature(shingles).tolist() == [
        np.roll(hasher.shifted, -k)[indices].min() for k in range(12)
    ]


def test_band_collision_rate_matches_theoretical_probability():
    num_bands = bands_needed(0.8, 6, 1e-6)
    hasher = CirculantMinHash(num_bands, 6, seed=0)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 1 << 63, (2_000, 100)).astype(np.uint64)
    collision_counts = np.array(
        [
            (hasher.band_keys(union[:90]) == hasher.band_keys(union[10:])).sum()
            for union in unions
        ]
    )
    assert (
        collision_counts.min() > 0
        and collision_counts.mean() / num_bands == pytest.approx(0.8**6, abs=0.01)
    )


@pytest.mark.parametrize("width", [2, 5])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, without_broadcasts, width
):
    rng = random.Random(width)
    passage = make_prose(1, 100)
    words = make_prose(2, 400).split()
    texts = [
        apply_random_edits(
            make_prose(3, 150), rng, rng.randint(8 // width, 30 // width)
        )
        for _ in range(120)
    ]
    texts += [f"{make_prose(100 + i, 5 + i % 40)} {passage}" for i in range(100)]
    texts += [
        " ".join(words[start : start + 100]) for start in rng.sample(range(300), 45)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "É",
        "é",
        "a b",
        "A\tB",
        "b a",
        passage.upper(),
        passage,
    ]
    # With two-word shingles, the first pair is exactly at the 0.8 Jaccard threshold and the second just below.
    texts += ["p q r s t", "p q r s t u", "h i j k", "h i j k l"]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts),
        SimilarityConfig(shingle_words=width, block_shingles=4_000),
    )
    assert sorted(groups_df.collect()) == brute_force_groups(texts, width)


def test_avoids_pairwise_comparison_for_dense_clusters_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(0)
    passage = make_prose(1, 300)
    probe_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(members, *args):
        probe_counts.append(members.filter("probes").count())
        return original_confirm(members, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    texts = [apply_random_edits(passage, rng, 2) for _ in range(600)] + [
        f"{passage} {make_prose(i, 120)}" for i in range(2, 602)
    ]
    groups_df = near_duplicate_groups(make_documents(spark, texts))
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0
    ] * 600 + list(range(600, 1_200))
    assert probe_counts[1] == 0


def test_edge_case_rows_preserve_columns_and_deduplicate_by_id(spark):
    docs = add_conflicting_columns(
        make_edge_case_documents(spark), "node", "place", "text_hash", "kept"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(deduped_df.collect()) <= set(
        docs.collect()
    )
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*range(len(EDGE_CASE_TEXTS)), 100, 101, None, None]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, sample_data):
    expected = run_corpus_sql(load_sql_definition("llm/near_duplicates"), sample_data)
    assert_tables_equal(queries.near_duplicates(spark, sample_data).toArrow(), expected)
