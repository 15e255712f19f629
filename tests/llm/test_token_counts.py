import struct
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_prose,
    read_sample_rows,
    get_vocabulary_file,
    add_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.token_counts import (
    PrefixTrie,
    UnigramModel,
    count_tokens,
    load_unigram_model,
)

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TOY_SCORES = {"a": -1, "b": -2, "ab": -3, "ba": -2.5, "aab": -4, "bbb": -7, "éa": -5}


@pytest.fixture(scope="module")
def model():
    return load_unigram_model(get_vocabulary_file(SENTENCEPIECE_MODEL_FILE))


def reference_token_count(model, text):
    """Count tokens by running Viterbi over the full text, without pre-tokenization or a trie."""
    text, best = model.normaliser.normalize(text or ""), [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(0, end - 16), end)
            if text[start:end] in model.scores
        ]
        edges = [(start, model.scores[text[start:end]], 1) for start in starts]
        if end - 1 not in starts:
            edges.append((end - 1, model.unknown_score, len(text[end - 1].encode())))
        best.append(
            min(
                (best[start][0] - score, best[start][1] + n_tokens)
                for start, score, n_tokens in edges
            )
        )
    return best[-1][1]


def serialize_unigram_model(scores):
    """Serialize piece scores as a SentencePiece unigram model protobuf with byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{value:02X}>", 0, 6) for value in range(256)),
    ]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    return b"".join(
        [
            *special_pieces,
            *(encode_piece(text, score, 1) for text, score in scores.items()),
            unigram_with_byte_fallback,
        ]
    )


@settings(deadline=None)
@given(words=st.lists(st.text("abé", min_size=1, max_size=8), max_size=10))
def test_trie_finds_optimal_segmentation(words):
    def enumerate_segmentations(word):
        if not word:
            yield 0, 0
        for piece, score in {**TOY_SCORES, "é": -17}.items():
            if word.startswith(piece):
                yield from (
                    (cost - score, n + 1 + (piece == "é"))
                    for cost, n in enumerate_segmentations(word[len(piece) :])
                )

    trie = PrefixTrie(
        UnigramModel(TOY_SCORES, SentencePieceProcessor(), byte_fallback=True)
    )
    assert list(map(trie.insert, words)) == [
        min(enumerate_segmentations(word))[1] for word in words
    ]
    assert len(trie) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_unigram_token_counts_match_sentencepiece(spark, model, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(model.scores))
    texts = [*(make_prose(n, 100) for n in range(30)), "数据🙂  und\tmehr\n", ""]
    counts_df = count_tokens(
        make_documents(spark, texts), load_unigram_model(str(path))
    )
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        len(reference_tokenizer.encode(text)) for text in texts
    ]


def test_tokens_are_counted_per_row_for_edge_cases(spark, model):
    docs = add_conflicting_columns(make_edge_case_documents(spark), "n_tokens")
    expected = Counter(
        (row.doc_id, reference_token_count(model, row.text)) for row in docs.collect()
    )
    assert (
        Counter(
            (row.doc_id, row.n_tokens) for row in count_tokens(docs, model).collect()
        )
        == expected
    )
    assert count_tokens(make_documents(spark, [None, ""]), model).collect() == [
        (0, 0, 0),
        (1, 0, 0),
    ]
    assert count_tokens(docs.limit(0), model).collect() == []


def test_sample_corpus_counts_match_reference_and_approximate_bpe(
    spark, sample_data, model
):
    counts = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, sample_data).collect()
    }
    docs = read_sample_rows(sample_data, "documents")
    assert counts == {
        doc["doc_id"]: reference_token_count(model, doc["text"]) for doc in docs
    }
    bpe_token_count = sum(
        len(model.normaliser.encode(doc["text"] or "")) for doc in docs
    )
    assert sum(counts.values()) == pytest.approx(bpe_token_count, rel=0.05)
