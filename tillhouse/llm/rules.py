"""Quality rules with cutoffs certified to bound the false rejection rate, using only built-in expressions.

All rules tighten together over a sequence of strictness levels defined independently of the labels. In each
stratum, levels are tested from lenient to strict on held-out good documents with an exact binomial test,
and the last level before the first failure is selected. Fixed-sequence testing needs no multiple-testing
correction across levels; across strata, the error budget is split with a Bonferroni correction. See
Angelopoulos et al., "Learn then Test" (2021).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.llm.frames import (
    restore_columns,
    checkpoint_step,
    stash_columns,
    with_quality_labels,
)
from tillhouse.llm.statistics import STATISTICS, share
from tillhouse.operators.lookup import lookup_join


class QualityRule(NamedTuple):
    """Rejects a document whose ratio of two statistics exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 2.5, 0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.95, 0.35),
    QualityRule("doubled_words", "n_doubled_words", "n_words", 0.9, 0.25),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.3),
    QualityRule("digits", "n_digits", "word_chars", 0.9, 0.4),
    QualityRule("long_words", "word_chars", "n_words", 60, 10),
)

_TERM_BLOCK_SIZE = 4096


def fails_base_rules() -> Column:
    """Return whether a document has fewer than 10 words or more than 20% of its words in repeated windows."""
    return (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )


def certify_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    risk: float = 0.05,
    error: float = 0.05,
    levels: int = 20,
) -> DataFrame:
    """Return the strictest certified ``level`` and ``cutoffs`` per ``stratum``, with their test statistics.

    With probability at least 1 - ``error``, simultaneously for all strata, the combined rules reject at most
    a fraction ``risk`` of the good documents that pass the base rules. ``p_value`` is within its error budget
    if and only if the Clopper-Pearson upper bound for ``n_rejected`` out of ``n_good`` is at most ``risk``.

    ``stats_df`` is the output of ``statistics.add_text_statistics``; ``labels`` marks good ids with ``quality`` 1.
    Duplicate rows count once, null ids and labels are ignored, and null is treated as its own stratum.
    Strata with too few good labels to certify any level are omitted.
    """
    if not (
        0 < risk < 1
        and 0 < error < 0.5
        and levels > 1
        and all(0 < r.strict <= r.lenient for r in rules)
    ):
        raise ConfigurationError(
            "Rules need 0 < risk < 1, 0 < error < 0.5, two levels or more and falling cutoffs."
        )
    eligible_docs = stats_df.select(
        "doc_id", F.col(stratum).alias("stratum"), *STATISTICS
    ).filter(~fails_base_rules())
    good_docs = with_quality_labels(eligible_docs, labels).filter("quality = 1")

    def get_cutoffs(level: Column) -> Column:
        steps = [step / (levels - 1) for step in range(levels)]
        cutoffs_by_level = [
            [round(r.lenient * (r.strict / r.lenient) ** step, 6) for r in rules]
            for step in steps
        ]
        rule_names = F.lit([rule.name for rule in rules])
        return F.array(
            *(
                F.map_from_arrays(rule_names, F.lit(values))
                for values in cutoffs_by_level
            )
        )[level]

    docs_by_level = good_docs.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))
    )
    is_rejected = F.size(_broken_rules(rules, get_cutoffs(F.col("level")))) > 0
    counts = docs_by_level.groupBy("stratum", "level").agg(
        F.count("*").alias("n_good"), F.count_if(is_rejected).alias("n_rejected")
    )
    counts = checkpoint_step(counts, "rule-trials")
    stratum_alpha = error / max(1, counts.filter("level = 0").count())

    # At or above the mean the tail probability is at least 0.5, so those levels fail without computing it.
    tested_levels = binomial_tails(
        counts.filter(F.col("n_rejected") < risk * F.col("n_good")), risk
    )
    in_sequence = (
        F.row_number().over(Window.partitionBy("stratum").orderBy("level"))
        == F.col("level") + 1
    )
    certified_levels = (
        tested_levels.filter(F.col("p_value") <= stratum_alpha)
        .withColumn("in_sequence", in_sequence)
        .filter("in_sequence")
    )
    strictest_levels = certified_levels.groupBy("stratum").agg(
        F.max(F.struct("level", "n_good", "n_rejected", "p_value")).alias("last")
    )
    return checkpoint_step(
        strictest_levels.select("stratum", "last.*").withColumn(
            "cutoffs", get_cutoffs(F.col("level"))
        ),
        "cutoffs",
    )


def apply_rules(
    stats_df: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add or replace the ``base_failed``, ``broken_rules`` (names of violated rules) and ``kept`` columns.

    Rows are evaluated independently, regardless of id. Null and empty texts fail the base rules, and a ratio
    equal to its cutoff passes. Only the base rules apply in a stratum without certified cutoffs.
    """
    # Wrap the stratum in a struct to make the join null-safe.
    join_key = F.struct(F.col(stratum).alias("stratum"))
    keyed_df = stash_columns(
        stats_df, key=join_key, doc_id="doc_id", **{name: name for name in STATISTICS}
    )
    lookup_df = cutoffs.select(F.struct("stratum").alias("key"), "cutoffs")
    result_cols = {
        "base_failed": fails_base_rules(),
        "broken_rules": _broken_rules(rules, F.col("cutoffs")),
    }
    evaluated_df = lookup_join(
        keyed_df, lookup_df, "key", spread_by="doc_id"
    ).withColumns(result_cols)
    evaluated_df = evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )
    return restore_columns(evaluated_df, stats_df, *result_cols, "kept")


def binomial_tails(trials: DataFrame, rate: float) -> DataFrame:
    """Add ``p_value``, the binomial CDF at ``n_rejected`` for ``n_good`` trials with probability ``rate``.

    All terms are summed, in blocks so that array sizes stay bounded as the number of labels grows.
    """
    n = F.col("n_good")
    first_term = F.col("first_term")

    def add_term(acc: Column, k: Column) -> Column:
        log_coefficient = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        return acc + F.exp(
            log_coefficient + k * math.log(rate) + (n - k) * math.log1p(-rate)
        )

    blocks = trials.withColumn(
        "first_term",
        F.explode(F.sequence(F.lit(0), "n_rejected", F.lit(_TERM_BLOCK_SIZE))),
    )
    terms = F.sequence(
        first_term, F.least(first_term + _TERM_BLOCK_SIZE - 1, F.col("n_rejected"))
    )
    return blocks.groupBy(*trials.columns).agg(
        F.sum(F.aggregate(terms, F.lit(0.0), add_term)).alias("p_value")
    )


def _log_factorial(n: Column) -> Column:
    """Compute log(n!). Above 20, the limit of ``factorial``, use Stirling's series, accurate to double precision."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(
        x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    )


def _broken_rules(rules: Sequence[QualityRule], cutoffs: Column) -> Column:
    violations = (
        F.when(share(rule.part, rule.whole) > cutoffs[rule.name], rule.name)
        for rule in rules
    )
    return F.array_compact(F.array(*violations))
