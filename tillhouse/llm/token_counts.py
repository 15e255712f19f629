"""Count tokens under a unigram model without materializing the tokens.

A prefix's forward score (the cost of its best segmentation) is independent of the text after it.
Each task therefore inserts its distinct pre-tokens into a trie and scores each node once for all
words sharing that prefix. A pre-token's terminal node holds its token count.
"""

import math
import re
from collections import deque
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.errors import ConfigurationError
from tillhouse.llm.batches import (
    dictionary_encode_pieces,
    lengths_to_offsets,
    split_batches,
)
from tillhouse.llm.frames import text_or_empty

_PRE_TOKEN_PATTERN = re.compile("▁*[^▁]+|▁+")
# A cost packs the fixed-point negative log probability above a 32-bit token count. One addition
# updates both, and ties in probability go to the segmentation with fewer tokens.
_COUNT_BITS = 32
_PRECISION = 1 << 24
_UNKNOWN_PENALTY = 10
# Longer prefixes are rarely shared, so they are scored as usual but not stored in the trie.
_TRIE_DEPTH = 64


class UnigramModel:
    """Vocabulary pieces with their log probabilities, and the matching SentencePiece normaliser."""

    def __init__(
        self,
        scores: Mapping[str, float],
        normaliser: SentencePieceProcessor,
        byte_fallback: bool,
    ):
        self.scores = dict(scores)
        self.normaliser = normaliser
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY


def load_unigram_model(path: str) -> UnigramModel:
    """Load a SentencePiece model whose pieces don't cross word boundaries.

    Unigram models provide log probabilities. BPE models only store integer merge ranks, so their
    probabilities are derived from piece ids using Zipf's law. The resulting counts come from a
    unigram segmentation over the same vocabulary and only approximate the BPE counts.
    """
    processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    special_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    pieces, scores = processor.id_to_piece(ids), processor.get_score(ids)
    if not all(map(_PRE_TOKEN_PATTERN.fullmatch, pieces)):
        raise ConfigurationError(
            f"{path} has pieces that span words, so words can't be counted apart."
        )
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
    return UnigramModel(
        dict(zip(pieces, scores, strict=True)),
        processor,
        any(map(processor.is_byte, range(len(processor)))),
    )


class PrefixTrie:
    """Trie that caches the forward score of each pre-token prefix."""

    def __init__(self, model: UnigramModel):
        self._model = model
        # Include every suffix of each piece so the backward search can stop at the first miss.
        self._costs = {
            piece[start:]: None
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._costs.update(
            (piece, _encode_cost(score, 1)) for piece, score in model.scores.items()
        )
        self._longest = max(map(len, model.scores))
        self.clear()

    def __len__(self) -> int:
        return len(self._children)

    def clear(self) -> None:
        """Remove all cached prefixes."""
        self._children: dict[tuple[int, str], int] = {}
        self._forward = [0]

    def insert(self, word: str) -> int:
        """Insert a pre-token, scoring only uncached prefixes, and return its token count."""
        children = self._children
        forward_scores = self._forward
        node, recent_scores = 0, deque([0], self._longest)
        for end, char in enumerate(word[:_TRIE_DEPTH], 1):
            node = children.setdefault((node, char), len(forward_scores))
            if node == len(forward_scores):
                forward_scores.append(self._score(word, end, recent_scores))
            recent_scores.appendleft(forward_scores[node])
        for end in range(_TRIE_DEPTH + 1, len(word) + 1):
            recent_scores.appendleft(self._score(word, end, recent_scores))
        return recent_scores[0] % (1 << _COUNT_BITS)

    def _score(self, word: str, end: int, recent_scores: deque[int]) -> int:
        """Compute the forward score of ``word[:end]`` from the preceding prefix scores, most recent first."""
        costs = self._costs
        char = word[end - 1]
        best_score = math.inf
        if costs.get(char) is None:
            n_tokens = len(char.encode()) if self._model.byte_fallback else 1
            best_score = recent_scores[0] + _encode_cost(
                self._model.unknown_score, n_tokens
            )
        for length, prefix_score in enumerate(recent_scores, 1):
            cost = costs.get(word[end - length : end], False)
            if cost is False:
                break
            if cost is not None and prefix_score + cost < best_score:
                best_score = prefix_score + cost
        return best_score


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens`` and ``n_tokens`` for each full text, without a shuffle.

    Special tokens are excluded, and ties between segmentations go to the one with fewer tokens. An
    out-of-vocabulary character counts as one token per byte with byte fallback, otherwise as one token.
    Null or empty text has zero tokens. Each input row produces one output row, even if its id is null
    or duplicated. Other columns are ignored.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(model)
        for batch in split_batches(batches, "text"):
            trie.clear()
            texts = map(model.normaliser.normalize, batch["text"].to_pylist())
            pre_tokens, doc_offsets = dictionary_encode_pieces(
                map(_PRE_TOKEN_PATTERN.findall, texts)
            )
            terminal_counts = np.fromiter(
                map(trie.insert, pre_tokens.dictionary.to_pylist()), np.int64
            )
            token_counts = np.diff(
                lengths_to_offsets(terminal_counts[pre_tokens.indices.to_numpy()])[
                    doc_offsets
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": np.diff(doc_offsets),
                    "n_tokens": token_counts,
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_pretokens bigint, n_tokens bigint"
    )


def _encode_cost(score: float, n_tokens: int) -> int:
    return (round(-score * _PRECISION) << _COUNT_BITS) + n_tokens
