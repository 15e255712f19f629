import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    make_prose,
    read_sample_rows,
    get_vocabulary_file,
    add_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    HierarchicalRoundRobin,
    DeficitRoundRobin,
    assemble_sequences,
    pack,
)
from tillhouse.llm.tokenizing import TextEncoder

VOCABULARY_FILE = "byte_bpe_50k.json"


def load_reference_encoder(filename):
    tokenizer = Tokenizer.from_file(get_vocabulary_file(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_vocabulary_file(VOCABULARY_FILE))


def assert_full_sequences(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def tokens_by_sequence(pieces):
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
    return [token_counts[sequence_id] for sequence_id in range(len(token_counts))]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    encode = TextEncoder(get_vocabulary_file(name))
    reference_encode = load_reference_encoder(name)
    unicode_text = " ".join(
        f"a{chr(code_point)}'s"
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    )
    for text in [
        *EDGE_CASE_TEXTS[1:],
        make_prose(0, 3_000),
        "x" * 1_100_000,
        unicode_text,
    ]:
        assert encode(text).tolist() == reference_encode(text)


@settings(deadline=None)
@given(
    totals=st.lists(st.integers(0, 200), min_size=4, max_size=4),
    weights=st.permutations([1, 3, 9, 19]),
    run=st.sampled_from([1, 2, 8]),
)
def test_closed_form_matches_simulated_deficit_round_robin(totals, weights, run):
    emitted = [0] * 4
    deficits = [0] * 4
    credits = [0] * 4
    stream = []
    while emitted != totals:
        for queue in range(4):
            credits[queue] += Fraction(16 * weights[queue], sum(weights))
            if credits[queue] >= run:
                num_tokens, deficits[queue] = divmod(
                    deficits[queue] + credits[queue], 1
                )
                end = min(emitted[queue] + num_tokens, totals[queue])
                stream += [(queue, offset) for offset in range(emitted[queue], end)]
                emitted[queue], credits[queue] = end, 0
    queues, offsets = np.array(stream, np.int64).reshape(-1, 2).T
    assert DeficitRoundRobin(totals, weights, 16, run).positions(
        queues, offsets
    ).tolist() == list(range(len(stream)))


def test_sequences_match_target_mixture_until_source_is_exhausted(
    spark, encoder, configure
):
    docs = make_documents(
        spark, (make_prose(i, 20 + i) for i in range(150)), source="abc" * 50
    )
    options = {
        "end_id": 1,
        "sequence_tokens": 256,
        "weights": {"a": 0.6, "b": 0.3, "c": 0.1},
        "run_tokens": 4,
    }
    pieces = pack(docs, encoder, **options).collect()
    assert_full_sequences(pieces, 256)

    sequences = tokens_by_sequence(pieces)
    with_a = [s for s in sequences if s["a"]][:-1]
    after_a = [s for s in sequences if s["b"] and not s["a"]][:-1]
    assert min(len(with_a), len(after_a)) > 20
    cumulative_counts = Counter()
    for num_sequences, sequence in enumerate(with_a, 1):
        cumulative_counts += sequence
        assert all(
            abs(cumulative_counts[source] - 256 * num_sequences * weight) <= 3
            for source, weight in options["weights"].items()
        )
    assert all(abs(sequence["b"] - 192) <= 32 for sequence in after_a)

    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert sorted(pack(docs.repartition(5), encoder, **options).collect()) == sorted(
        pieces
    )


def test_edge_case_rows_preserve_all_tokens(spark, encoder):
    docs = add_conflicting_columns(
        make_edge_case_documents(spark), "ids", "queue", "offset", "draw"
    )
    reference_encode = load_reference_encoder(VOCABULARY_FILE)
    packed_df = pack(docs, encoder, end_id=70_000, sequence_tokens=100)
    pieces = packed_df.collect()
    assert_full_sequences(pieces, 100)
    actual = (
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    )
    expected = (
        (doc.doc_id, *token)
        for doc in docs.collect()
        for token in enumerate([*reference_encode(doc.text), 70_000])
    )
    assert Counter(actual) == Counter(expected)

    stream = b"".join(
        piece.ids
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    )
    sequences = sorted(
        assemble_sequences(packed_df, pad_id=7, sequence_tokens=100).collect()
    )
    assert b"".join(row.ids for row in sequences) == stream + b"\7\0\0\0" * (
        100 - sequences[-1].n_tokens
    )
    assert pack(docs.limit(0), encoder, end_id=1).collect() == []


def test_tokens_per_source_stay_bounded_with_many_sources(spark, encoder):
    docs = make_documents(
        spark, [make_prose(0, 100)] * 1_000, source=list(map(str, range(1_000)))
    )
    pieces = pack(docs, encoder, end_id=1).drop("ids").collect()
    assert_full_sequences(pieces, 2048)
    assert (
        max(max(sequence.values()) for sequence in tokens_by_sequence(pieces)) <= 2 * 16
    )


@pytest.mark.parametrize("count", [5, 131, 17_000])
def test_hierarchical_round_robin_schedules_every_token_once_in_order(count):
    totals = np.random.default_rng(0).integers(1, 60, count)
    scheduler = HierarchicalRoundRobin(
        totals.tolist(), totals.tolist(), 2048, 16, direct=2
    )
    queues, positions, lengths = scheduler.scatter(
        np.arange(count), np.zeros_like(totals), totals
    )
    assert np.array_equal(np.bincount(queues, lengths), totals)
    assert (np.diff(queues) >= 0).all() and (
        np.diff(positions)[np.diff(queues) == 0] > 0
    ).all()
    assert [0, *sorted(positions + lengths)] == [*sorted(positions), totals.sum()]


def test_preserves_all_tokens_when_sources_exceed_runs_per_sequence(spark, encoder):
    texts = [make_prose(i, 10) for i in range(60)]
    packed_df = pack(
        make_documents(spark, texts, source=list(map(str, range(60)))),
        encoder,
        end_id=1,
        sequence_tokens=64,
    )
    assert_full_sequences(packed_df.collect(), 64)
    assert (
        packed_df.groupBy().sum("length").first()[0]
        == sum(map(len, map(load_reference_encoder(VOCABULARY_FILE), texts))) + 60
    )


def test_encoder_is_serializable_after_use(spark, encoder):
    text = "<|endoftext|>" * 500
    ids = encoder(text)
    assert (
        pack(make_documents(spark, [text]), encoder, end_id=1).first().doc_tokens
        == len(ids) + 1
    )


def test_sample_corpus_is_packed_losslessly_with_proportional_source_mix(
    spark, sample_data
):
    reference_encode = load_reference_encoder(VOCABULARY_FILE)
    pieces = sorted(queries.mixture_packing(spark, sample_data).collect())
    ids_by_doc = {
        doc["doc_id"]: np.array([*reference_encode(doc["text"]), 1], "<u4")
        for doc in read_sample_rows(sample_data, "documents")
    }
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert_full_sequences(pieces, 2048)

    sequences = tokens_by_sequence(pieces)
    source_totals = sum(sequences, Counter())
    for sequence in sequences[1:-2]:
        assert all(
            abs(sequence[source] - 2048 * num_tokens / source_totals.total()) <= 12
            for source, num_tokens in source_totals.items()
        )
