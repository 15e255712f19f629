"""Per-document text statistics for the quality rules and classifier, using only built-in expressions."""

from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import restore_columns, stash_columns, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_SIZE = 5
# Common characters, stripped once so that the symbol, uppercase and digit regexes scan less text.
_PLAIN_TEXT_PATTERN = f"[{ascii_lowercase} ,.]+"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the ``STATISTICS`` columns for each text, without a shuffle.

    Words are delimited by ASCII whitespace, and lines count only if they contain a word.
    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    duplicates of an earlier line, ``n_repeat_words`` words in any five-word window that repeats within
    the text, and ``n_doubled_words`` words equal to the next word. All are 0 for a null or empty text.
    """
    # Use separate columns for intermediate steps where possible: they get codegen, while lambdas are interpreted.
    tokenized_df = stash_columns(
        docs,
        words=F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0),
        lines=F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
        signs=F.regexp_replace(text_or_empty(), _PLAIN_TEXT_PATTERN, ""),
    )
    words, lines, remaining_chars, hashes = map(
        F.col, ("words", "lines", "signs", "hashes")
    )
    hashed_df = tokenized_df.withColumn("hashes", _window_hashes(words)).withColumn(
        "by_hash", _sort_if_has_duplicates(hashes)
    )
    stat_exprs = (
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.regexp_count(remaining_chars, F.lit("[#*$%&|<>]")),
        F.size(lines) - F.size(F.array_distinct(lines)),
        _words_in_repeated_windows(words, _duplicate_key_starts(F.col("by_hash"))),
        F.size(lines),
        F.size(F.array_distinct(words)),
        F.size(F.filter(words, lambda word, index: word == F.get(words, index + 1))),
        F.regexp_count(remaining_chars, F.lit(r"\p{Lu}")),
        F.regexp_count(remaining_chars, F.lit("[0-9]")),
    )
    counts = F.struct(
        *(
            expr.cast("bigint").alias(name)
            for name, expr in zip(STATISTICS, stat_exprs, strict=True)
        )
    )
    # A generator computes the counts once and keeps them from being inlined into downstream filter predicates.
    stats_df = hashed_df.withColumn("counts", counts).select(
        "*", F.inline_outer(F.array("counts"))
    )
    return restore_columns(stats_df, docs, *STATISTICS)


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two statistics, clamping the denominator to at least 1 so that 0/0 yields 0."""
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often lambdas in ``func`` reference it."""
    return F.transform(F.array(value), func)[0]


def _window_hashes(words: Column) -> Column:
    """Return a hash of each sliding word window, or null if the text has fewer than two windows."""

    def hash_windows(hashes: Column) -> Column:
        shifted = (
            F.slice(hashes, offset + 1, F.size(hashes) - _WINDOW_SIZE + 1)
            for offset in range(_WINDOW_SIZE)
        )
        return F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window))

    return F.when(
        F.size(words) > _WINDOW_SIZE,
        _bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_windows),
    )


def _sort_if_has_duplicates(keys: Column) -> Column:
    """Pair each ``key`` with its index (``start``) and sort by key. Return null if all keys are distinct."""
    entries = F.arrays_zip(
        keys.alias("key"), F.sequence(F.lit(0), F.size(keys) - 1).alias("start")
    )
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.sort_array(entries))


def _duplicate_key_starts(ordered: Column) -> Column:
    """Return the ``start`` of each entry with a duplicate ``key``. The entries must be sorted by key."""

    def has_duplicate_key(entry: Column, index: Column) -> Column:
        previous_key, next_key = (
            F.get(ordered, index + offset)["key"] for offset in (-1, 1)
        )
        return (entry["key"] == previous_key) | (entry["key"] == next_key)

    return F.filter(ordered, has_duplicate_key)["start"]


def _words_in_repeated_windows(words: Column, candidate_starts: Column) -> Column:
    """Count words in repeated windows. Only candidate windows are compared, by text to rule out hash collisions."""

    def build_window_entry(start: Column) -> Column:
        window_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_SIZE))
        )
        return F.struct(window_text.alias("key"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(_WINDOW_SIZE)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    duplicate_starts = _bind_once(
        F.sort_array(F.transform(candidate_starts, build_window_entry)),
        _duplicate_key_starts,
    )
    return F.coalesce(
        _bind_once(F.sort_array(duplicate_starts), count_covered_words), F.lit(0)
    )
