"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding the pair's bytes yields the same two tokens. Every byte prefix therefore has one valid
last token: the suffix that is compatible with the last token of the preceding bytes. Each entry in this
last-token table depends only on its prefix, so words with a common prefix share entries, an append
extends the table, and an edit invalidates entries only up to the end of the affected word.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.llm.batches import dictionary_encode_pieces, split_batches
from tillhouse.llm.frames import text_or_empty

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. They are pre-tokenized as symbols to match tiktoken.
_NEWER_UNICODE_LETTERS = re.compile(
    "[^\x00-\u0557](?<=["
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f])"
)

_NUM_BYTE_TOKENS = 256
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_EDITABLE_SCHEMA = "doc_id bigint, text string, ids array<int>, last_tokens array<int>"


class Vocabulary:
    """BPE tokens in merge order, starting with the single-byte tokens. A token's id is its rank."""

    def __init__(self, byte_tokens: Sequence[bytes], pattern: str):
        self.tokens = list(byte_tokens)
        self._pattern = regex.compile(pattern)
        self._ids = {token: rank for rank, token in enumerate(byte_tokens)}
        self._merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._longest = 1

    def add_merge(self, left: int, right: int) -> None:
        """Add the token formed by merging ``left`` and ``right``, assigning it the next id."""
        token = self.tokens[left] + self.tokens[right]
        rank = len(self.tokens)
        self.tokens.append(token)
        self._ids[token] = self._merges[left, right] = rank
        self._parts[rank] = left, right
        self._longest = max(self._longest, len(token))

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes their merges in reverse rank order, checking at each step that the pair at the token
        boundary has no higher-priority merge. Ties go to the leftmost merge.
        """
        merges = self._merges
        parts = self._parts
        rank_limit = len(self.tokens)
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, parts[left][1]
            else:
                rank_limit, right = right + 1, parts[right][0]
        return False

    def extend(self, last_tokens: list[int], piece: bytes) -> list[int]:
        """Extend ``last_tokens`` in place with the last token of each remaining prefix of ``piece``."""
        get_token_id = self._ids.get
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            for start in range(max(0, end - self._longest), end):
                token_id = get_token_id(piece[start:end])
                if token_id is not None and (
                    not start or self.stay_apart(last_tokens[start - 1], token_id)
                ):
                    last_tokens.append(token_id)
                    break
        return last_tokens

    def trace(self, last_tokens: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to recover the token ids."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` with the split pattern into pieces that are encoded independently."""
        if text.isascii() or not _NEWER_UNICODE_LETTERS.search(text):
            return self._pattern.findall(text)
        masked = _NEWER_UNICODE_LETTERS.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def pieces(self, text: str) -> dict[int, bytes]:
        """Return the pieces from ``split`` as UTF-8 bytes, keyed by starting byte offset."""
        byte_pieces = [piece.encode() for piece in self.split(text)]
        return dict(
            zip(accumulate(map(len, byte_pieces), initial=0), byte_pieces, strict=False)
        )


@cache
def load_ranks(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a file of ``base64-token rank`` lines. ``pattern`` must split any text without gaps."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens_by_rank = {
        int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
    }
    tokens = [tokens_by_rank.get(rank, b"") for rank in range(len(tokens_by_rank))]
    if set(tokens[:_NUM_BYTE_TOKENS]) != {
        bytes([value]) for value in range(_NUM_BYTE_TOKENS)
    }:
        raise ConfigurationError(
            f"{path} doesn't begin with the {_NUM_BYTE_TOKENS} single bytes."
        )
    vocabulary = Vocabulary(tokens[:_NUM_BYTE_TOKENS], pattern)
    for token in tokens[_NUM_BYTE_TOKENS:]:
        parts = vocabulary.trace(vocabulary.extend([], token))
        if len(parts) != 2:
            raise ConfigurationError(
                f"Rank {len(vocabulary.tokens)} of {path} is no merge of two earlier tokens."
            )
        vocabulary.add_merge(*parts)
    return vocabulary


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full document, returning ``doc_id`` and ``ids`` without special tokens or a shuffle.

    Null or empty text yields an empty array. Runtime is linear even for a single very long word. Each
    input row produces one output row, even if its id is null or duplicated; other columns are ignored.
    With ``round_trip``, the same task also adds the ``decoded`` column that ``decode`` would produce.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary.tokens, pa.binary())
        for batch in split_batches(batches, "text"):
            pieces, doc_offsets = dictionary_encode_pieces(
                map(vocabulary.split, batch["text"].to_pylist())
            )
            ids_by_piece = _encode_distinct(
                pieces.dictionary.cast(pa.binary()), vocabulary
            ).take(pieces.indices)
            ids = pa.ListArray.from_arrays(
                ids_by_piece.offsets.take(doc_offsets), ids_by_piece.values
            )
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                encoded.append_column("decoded", _decode_to_bytes(ids, tokens))
                if round_trip
                else encoded
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + ", decoded binary" * round_trip,
    )


def _encode_distinct(pieces: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode pieces in sorted order, reusing last-token entries for the prefix shared with the previous piece."""
    sort_indices = pc.sort_indices(pieces)
    ids = []
    offsets = [0]
    last_tokens = []
    previous = b""
    for piece in pieces.take(sort_indices).to_pylist():
        min_length = min(len(piece), len(previous))
        diff_bits = int.from_bytes(piece[:min_length], "big") ^ int.from_bytes(
            previous[:min_length], "big"
        )
        del last_tokens[min_length - (diff_bits.bit_length() + 7) // 8 :]
        ids += vocabulary.trace(vocabulary.extend(last_tokens, piece))
        offsets.append(len(ids))
        previous = piece
    return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())).take(
        pc.sort_indices(sort_indices)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes for ``ids``; null if the array is null or any id is null or unknown."""
    tokens = pa.array(vocabulary.tokens, pa.binary())

    @F.arrow_udf("binary")
    def join_tokens(ids: pa.Array) -> pa.Array:
        return _decode_to_bytes(ids, tokens)

    return encoded.withColumn("decoded", join_tokens("ids"))


def _decode_to_bytes(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    in_vocabulary = pc.and_(
        pc.greater_equal(ids.values, 0), pc.less(ids.values, len(tokens))
    )
    token_bytes = tokens.take(pc.if_else(in_vocabulary, ids.values, None))
    return pc.if_else(
        ids.is_valid(),
        pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes), b""),
        None,
    )


def encode_editable(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize like ``encode``, also returning the ``text`` and ``last_tokens`` columns that ``apply_edits`` needs."""
    initial_state = {
        "text": F.lit(""),
        "last_tokens": F.lit(None),
        "start": F.lit(None),
        "end": F.lit(None),
    }
    return apply_edits(
        docs.select("doc_id", text_or_empty().alias("replacement")).withColumns(
            initial_state
        ),
        vocabulary,
    )


def apply_edits(edits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply edits to encoded texts, recomputing last tokens only for the affected words.

    ``edits`` contains rows from ``encode_editable`` or this function, each with a ``replacement`` for
    the zero-based character range ``[start, end)``. A null start appends, a null end inserts
    and a null replacement deletes; out-of-range positions are clamped to the text bounds. The result
    is the same as calling ``encode_editable`` on the edited texts.
    """

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            split_batches(batches, "text", 1 << 20), "replacement", 1 << 20
        ):
            rows = batch.drop_columns("doc_id").to_pylist()
            texts, tables = zip(
                *(_apply_edit(vocabulary, **row) for row in rows), strict=True
            )
            columns = [
                pa.array(texts),
                pa.array(map(vocabulary.trace, tables), _TOKEN_IDS_TYPE),
                pa.array(tables, _TOKEN_IDS_TYPE),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", "text", "ids", "last_tokens"]
            )

    start = F.greatest(F.coalesce("start", F.length(text_or_empty())), F.lit(0))
    return edits.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        F.coalesce(F.col("last_tokens").cast("array<int>"), F.array()).alias("table"),
        start.alias("start"),
        F.greatest("end", start).alias("end"),
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    ).mapInArrow(edit_batches, _EDITABLE_SCHEMA)


def _apply_edit(
    vocabulary: Vocabulary,
    text: str,
    table: list[int],
    start: int,
    end: int,
    replacement: str,
) -> tuple[str, list[int]]:
    edited_text = text[:start] + replacement + text[end:]
    start_byte = len(text[:start].encode())
    old_end_byte = len(text[:end].encode())
    new_end_byte = start_byte + len(replacement.encode())
    old_pieces = vocabulary.pieces(text)
    new_table = []
    for offset, piece in vocabulary.pieces(edited_text).items():
        # Reuse entries for a piece's unchanged prefix if an old piece started at the corresponding offset.
        old_offset = (
            offset if offset < start_byte else offset - new_end_byte + old_end_byte
        )
        unchanged_len = (
            min(len(piece), start_byte - offset)
            if offset < start_byte
            else len(piece) * (offset >= new_end_byte)
        )
        reusable_len = min(unchanged_len, len(old_pieces.get(old_offset, b"")))
        new_table += vocabulary.extend(
            table[old_offset : old_offset + reusable_len], piece
        )
    return edited_text, new_table
