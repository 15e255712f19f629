"""Encode text to token ids from a ``tokenizers`` JSON file, fast enough for corpus-scale packing."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm.bpe import SPLIT_PATTERN

_WORD_END_PATTERN = re.compile(r"\S\s")
_LONG_RUN_THRESHOLD = 2048


class TextEncoder:
    """Encode text to the same ids as ``tokenizers``, adding no special tokens and treating their strings as plain text.

    Plain byte-level BPE uses tiktoken, which produces the same ids four times as fast. tiktoken can't
    handle very long runs without a word boundary, so texts containing one fall back to ``tokenizers``.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _extract_byte_bpe_ranks(json.loads(self._definition))
        self.size = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def __call__(self, text: str) -> np.ndarray:
        chunk_starts = range(0, len(text) - _LONG_RUN_THRESHOLD, _LONG_RUN_THRESHOLD)
        if self._ranks and all(
            _WORD_END_PATTERN.search(text, start, start + _LONG_RUN_THRESHOLD)
            for start in chunk_starts
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def __getstate__(self) -> dict:
        """Exclude cached encoders so each task rebuilds them: pickling loses a tokenizer's special-token setting."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_fast", "_general")
        }

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _extract_byte_bpe_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for byte-level BPE with the standard split and ids in merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(not token["special"] for token in definition.get("added_tokens", [])),
    ]
    if (
        any(unsupported_options)
        or "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
    remapped_bytes = [
        value for value in range(256) if not chr(value).isprintable() or value == 32
    ]
    char_to_byte = {
        chr(
            256 + remapped_bytes.index(value) if value in remapped_bytes else value
        ): value
        for value in range(256)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        merged_ids != sorted(set(merged_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }
