"""Vectorized segmentation of texts into deduplication units, each a run of whole words.

Each unit function takes the ``Words`` of a batch of texts and returns the start (inclusive) and end
(exclusive) word indices of its units. Units never cross text boundaries.
"""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.batches import lengths_to_offsets

_LETTER, _STOP, _SPACE, _LINE_BREAK = range(4)
# Indexed by code point. The last entry covers all higher code points, none of which is whitespace.
_CHAR_CLASSES = np.array(
    [_SPACE if chr(code).isspace() else _LETTER for code in range(0x3002)], np.uint8
)
_CHAR_CLASSES[list(b".!?")], _CHAR_CLASSES[ord("\n")] = _STOP, _LINE_BREAK
_SHORT_SENTENCE_CHARS = 24
_SOFT_LINE_WORDS = 20
_POSITION_BITS = 32


def normalise(text: str) -> str:
    """Normalise text for comparison: apply NFKC, case-fold and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


class Words:
    """The words of a batch of texts, flattened into parallel arrays.

    Attributes:
        rows: Index of the text containing each word.
        starts, ends: The word's offsets within its text, in code points.
        breaks: Number of line breaks since the previous word; at least two at the start of a text.
        stops: Whether the word contains a full stop, question mark or exclamation mark.
        hashes: Hash of the normalised word.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n\n".join(["", *texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        in_word = char_classes < _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )

        def count_per_word(char_class: int) -> np.ndarray:
            return np.bincount(
                ends.searchsorted(np.flatnonzero(char_classes == char_class), "right"),
                minlength=len(ends) + 1,
            )[:-1]

        text_offsets = lengths_to_offsets([len(text) + 2 for text in texts]) + 2
        self.rows = np.repeat(
            np.arange(len(texts)), np.diff(starts.searchsorted(text_offsets))
        )
        self.starts, self.ends = (
            starts - text_offsets[self.rows],
            ends - text_offsets[self.rows],
        )
        self.breaks = count_per_word(_LINE_BREAK)
        self.stops = count_per_word(_STOP) > 0
        self.hashes = _hash_words(joined, code_points[in_word], starts, ends)

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit digest of each run of words. Runs with equal normalised words have equal digests."""
        run_bytes = map(
            self.hashes.tobytes().__getitem__,
            map(slice, (8 * starts).tolist(), (8 * ends).tolist()),
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, run_bytes), np.uint64, len(starts)
        ).view(np.int64)

    def are_lines(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return whether each run of words starts and ends on a line boundary."""
        is_line_start = np.append(self.breaks > 0, True)
        return is_line_start[starts] & is_line_start[ends]

    def places(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of words in the whole batch that start before each (row, offset) position."""
        return ((self.rows << _POSITION_BITS) | self.starts).searchsorted(
            (rows << _POSITION_BITS) | offsets
        )


Runs = tuple[np.ndarray, np.ndarray]
Unit = Callable[[Words], Runs]


def lines(words: Words) -> Runs:
    """Split words into runs at line breaks."""
    return _runs_from_starts(words.breaks > 0)


def paragraphs(words: Words) -> Runs:
    """Split words into runs at blank lines."""
    return _runs_from_starts(words.breaks > 1)


def sentences(words: Words) -> Runs:
    """Split lines after each long sentence. Short sentences repeat by chance, so they merge with the next in the line."""
    is_start = words.breaks > 0
    starts, ends = _runs_from_starts(is_start | np.roll(words.stops, 1))
    is_long = words.ends[ends - 1] - words.starts[starts] > _SHORT_SENTENCE_CHARS
    is_start[starts[1:][is_long[:-1]]] = True
    return _runs_from_starts(is_start)


def soft_lines(words: Words, width: int = _SOFT_LINE_WORDS) -> Runs:
    """Select soft lines: overlapping, content-defined windows of ``width`` words.

    Among every ``width`` consecutive windows, the one with the minimum hash is selected (Schleimer et al.,
    "Winnowing", 2003). Copies of a passage of twice that length therefore share the same soft lines,
    regardless of line wrapping or surrounding text, except for fewer than ``width`` words at either end.
    """
    n_selections = len(words.hashes) - 2 * (width - 1)
    if n_selections <= 0:
        return _runs_from_starts(np.zeros(0, bool))
    # A window's hash is the sum of its word hashes, excluding the first. The low bits hold its position to break ties.
    prefix_sums = np.cumsum(words.hashes)
    keys = (
        prefix_sums[width - 1 :] - prefix_sums[: len(prefix_sums) - width + 1]
    ) << np.uint64(_POSITION_BITS)
    min_keys = _rolling_min(keys | np.arange(len(keys), dtype=np.uint64), width)
    selected_keys = _drop_consecutive_duplicates(
        min_keys[words.rows[:n_selections] == words.rows[-n_selections:]]
    )
    starts = (selected_keys % np.uint64(1 << _POSITION_BITS)).astype(np.int64)
    return starts, starts + width


def windows_around(
    words: Words, matches: Runs, is_repeat: np.ndarray, width: int = _SOFT_LINE_WORDS
) -> Runs:
    """Return every window of ``width`` words that could share a duplicated passage with one of the ``matches``.

    In a passage long enough to guarantee soft lines, every such window overlaps one. A shorter passage
    ends near its match. Windows inside an ``is_repeat`` match are skipped, as its first occurrence covers them.
    """
    (starts, ends), positions = matches, np.arange(len(words.rows))
    text_starts, text_ends = (
        words.rows.searchsorted(words.rows[starts], side) for side in ("left", "right")
    )
    margins = np.maximum(width - 1, 2 * (width - 1) - (ends - starts))

    def is_contained(run_starts: np.ndarray, run_ends: np.ndarray) -> np.ndarray:
        max_ends = np.zeros_like(positions)
        np.maximum.at(max_ends, run_starts, run_ends)
        return positions + width <= np.maximum.accumulate(max_ends)

    is_near_match = is_contained(
        np.maximum(starts - margins, text_starts), np.minimum(ends + margins, text_ends)
    )
    window_starts = positions[
        is_near_match & ~is_contained(starts[is_repeat], ends[is_repeat])
    ]
    return window_starts, window_starts + width


def distinct_runs(words: Words, units: Sequence[Unit]) -> Runs:
    """Return the deduplicated runs from all ``units``, sorted by position."""
    packed = [
        (starts << _POSITION_BITS) | ends
        for starts, ends in (unit(words) for unit in units)
    ]
    return np.divmod(
        _drop_consecutive_duplicates(np.sort(np.concatenate(packed))),
        1 << _POSITION_BITS,
    )


def _hash_words(
    joined: str, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a hash per word, normalising and hashing each distinct word only once."""
    buffers = [
        None,
        pa.py_buffer(code_points.itemsize * lengths_to_offsets(ends - starts)),
        pa.py_buffer(code_points),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    sample_indices = np.empty(len(encoded.dictionary), np.int64)
    sample_indices[word_ids] = np.arange(len(starts))
    distinct_words = map(
        joined.__getitem__,
        map(slice, starts[sample_indices].tolist(), ends[sample_indices].tolist()),
    )
    normalised = (
        unicodedata.normalize("NFKC", "\n".join(distinct_words))
        .casefold()
        .encode()
        .split(b"\n")
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, normalised), "<u8")[word_ids]


def _runs_from_starts(is_start: np.ndarray) -> Runs:
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    return bounds[:-1], bounds[1:]


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values. Each pass doubles the window covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
