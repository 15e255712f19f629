import base64
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_prose,
    read_sample_rows,
    get_vocabulary_file,
    add_conflicting_columns,
)
from tillhouse.errors import ConfigurationError
from tillhouse.llm import bpe, queries
from tillhouse.runtime import create_small_df

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_ranks(get_vocabulary_file(RANKS_FILE))


@pytest.fixture(scope="module")
def merge_encode():
    lines = map(
        bytes.split, Path(get_vocabulary_file(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=500, deadline=None)
@given(text=st.text("ab ", max_size=60) | st.text("=-. \n", max_size=80) | st.text())
def test_last_token_encoding_matches_merge_based_bpe(vocabulary, merge_encode, text):
    last_tokens = [
        token
        for piece in vocabulary.pieces(text).values()
        for token in vocabulary.extend([], piece)
    ]
    assert len(last_tokens) == len(text.encode())
    assert vocabulary.trace(last_tokens) == merge_encode(text)


def test_pretokenization_matches_tiktoken_across_code_points(vocabulary, merge_encode):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    # A contraction becomes a separate pre-token only after a letter, a digit or whitespace.
    assert vocabulary.split(text).count("'s") == merge_encode(text).count(
        vocabulary.tokens.index(b"'s")
    )


def test_last_token_table_encodes_every_prefix(vocabulary, merge_encode):
    word = "internationalisationssssss"
    last_tokens = vocabulary.extend([], word.encode())
    for end in range(len(word) + 1):
        assert vocabulary.trace(last_tokens[:end]) == merge_encode(word[:end])


def test_edge_case_rows_round_trip_independently(spark, vocabulary, merge_encode):
    docs = add_conflicting_columns(make_edge_case_documents(spark), "ids", "decoded")
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    expected = (
        (row.doc_id, tuple(merge_encode(row.text)), (row.text or "").encode())
        for row in docs.collect()
    )
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in result
    ) == Counter(expected)
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_very_long_word_round_trips(spark, vocabulary):
    text = "".join(random.Random(0).choices("abcdé", k=200_000))
    assert (
        bpe.decode(bpe.encode(make_documents(spark, [text]), vocabulary), vocabulary)
        .first()
        .decoded
        == text.encode()
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = create_small_df(
        spark,
        [(None,), ([-1],), ([0, 99_999],), ([None],), ([],), ([0],)],
        "ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == [
        None
    ] * 4 + [b"", vocabulary.tokens[0]]


def test_edits_and_appends_match_full_reencoding(spark, vocabulary, merge_encode):
    rng = random.Random(1)

    def random_text(max_length):
        return "".join(rng.choices("aeht 's1é数\n", k=rng.randint(0, max_length)))

    texts = [None, *(random_text(30) for _ in range(2_000))]
    offsets = [None, -2, *range(33)]
    edits = [
        (
            doc_id,
            rng.choice(offsets),
            rng.choice(offsets),
            rng.choice([None, random_text(5)]),
        )
        for doc_id in range(len(texts))
    ]
    edits_df = create_small_df(
        spark, edits, "doc_id bigint, start int, end int, replacement string"
    )
    encoded_df = bpe.encode_editable(make_documents(spark, texts), vocabulary)
    edited_rows = sorted(
        bpe.apply_edits(encoded_df.join(edits_df, "doc_id"), vocabulary).collect()
    )

    for row, text, (_, start, end, replacement) in zip(
        edited_rows, texts, edits, strict=True
    ):
        text = text or ""
        start = len(text) if start is None else max(start, 0)
        assert (
            row.text
            == text[:start] + (replacement or "") + text[max(start, end or 0) :]
        )
        assert row.ids == merge_encode(row.text)


def test_edit_reuses_last_tokens_outside_edited_region(spark, vocabulary):
    text = make_prose(0, 30)
    # One token per byte is not a valid encoding, so these entries remain only where nothing is recomputed.
    byte_tokens = [vocabulary.tokens.index(bytes([value])) for value in text.encode()]
    schema = "doc_id bigint, text string, last_tokens array<int>, start int, end int, replacement string"
    edit = 0, text, byte_tokens, text.index(" ", 90), None, " the"
    last_tokens = (
        bpe.apply_edits(create_small_df(spark, [edit], schema), vocabulary)
        .first()
        .last_tokens
    )
    assert (
        last_tokens[:90] == byte_tokens[:90] and last_tokens[-80:] == byte_tokens[-80:]
    )


def test_rejects_ranks_out_of_merge_order(tmp_path):
    tokens = [*(bytes([value]) for value in range(256)), b"abc", b"ab"]
    path = tmp_path / "ranks"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ConfigurationError, match="Rank 256"):
        bpe.load_ranks(str(path))


def test_sample_corpus_matches_tiktoken(spark, sample_data, merge_encode):
    def make_expected_row(doc):
        ids = merge_encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"] or "")
        )
        return doc["doc_id"], len(ids), *digests

    result = queries.bpe_round_trip(spark, sample_data).collect()
    assert sorted(result) == sorted(
        map(make_expected_row, read_sample_rows(sample_data, "documents"))
    )
