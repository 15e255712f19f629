"""Filter pages by URL using a curated allow/block list, then association rules mined from labelled URLs."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import restore_columns, checkpoint_step, stash_columns
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import create_small_df

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = "rule array<string>, anchor string, support bigint, confidence double"
# FP-growth enumerates every subset of a frequent basket, so larger baskets are mined level by level instead.
_BASKET_TOKENS = 12


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct lowercase tokens such as ``host:shop`` from the host, path and query, ignoring digits."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_list_entry(url: Column, curated_rules: Mapping[str, str]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching entry, or null. Ties are broken by name.

    An entry such as ``example.org/es/`` matches URLs on that host or its subdomains with that path prefix.
    """
    host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    match_exprs = []
    for rule in sorted(curated_rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, path_prefix = rule.partition("/")
        entry = F.struct(
            F.lit(rule).alias("rule"), F.lit(curated_rules[rule]).alias("verdict")
        )
        match_exprs.append(
            F.when(
                host.endswith(f".{domain}") & path.startswith(slash + path_prefix),
                entry,
            )
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def mine_block_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.001,
    min_rows: int = 5,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine ``url`` token itemsets that predict ``blocked``, returning ``rule``, ``support`` and ``confidence``.

    Candidate itemsets of any size are generated from blocked URLs, regardless of token position, and
    counted over all labelled URLs. ``support``, the number of blocked URLs matched, must reach both
    ``min_rows`` and the fraction ``min_support`` of all rows. A rule is pruned if a proper subset has
    equal or higher confidence. ``anchor`` is the rule's rarest token and serves as its index key.

    Duplicate rows are counted and rows with a null label are ignored. Too few blocked rows yield no rules.
    """
    tokenized = labelled.dropna(subset="blocked").select(
        url_tokens(F.col("url")).alias("tokens"), "blocked"
    )
    n_rows, n_blocked = tokenized.agg(F.count("*"), F.count_if("blocked")).first()
    min_count = max(min_rows, math.ceil(min_support * n_rows), 1)
    if n_blocked < min_count:
        return create_small_df(labelled.sparkSession, [], _RULES_SCHEMA)

    baskets = checkpoint_step(_drop_rare_tokens(tokenized, min_count), "url-baskets")
    label_counts = F.count_if("blocked").alias("n_blocked"), F.count_if(
        ~F.col("blocked")
    ).alias("n_allowed")
    basket_counts = checkpoint_step(
        baskets.groupBy("tokens").agg(*label_counts), "url-shapes"
    )

    # An itemset with this relative support over all blocked URLs must also reach it in the short or the long baskets.
    relative_support = (min_count - 0.5) / n_blocked
    is_short = F.size("tokens") <= _BASKET_TOKENS
    model = FPGrowth(itemsCol="tokens", minSupport=relative_support).fit(
        baskets.filter("blocked").filter(is_short)
    )
    itemsets = checkpoint_step(
        model.freqItemsets.select(F.sort_array("items").alias("rule")), "url-itemsets"
    )
    long_baskets = basket_counts.filter("n_blocked > 0").filter(~is_short)
    min_long_count = relative_support * (
        long_baskets.agg(F.sum("n_blocked")).first()[0] or 0
    )

    singletons = basket_counts.withColumn("anchor", F.explode("tokens")).withColumn(
        "rule", F.array("anchor")
    )
    first_level = _compute_rule_metrics(
        singletons, ["rule", "anchor"], min_count
    ).withColumns({"rarity": F.col("support"), "to_beat": F.lit(0.0)})
    levels = [checkpoint_step(first_level, "url-level")]
    # A rule with no false positives can't gain confidence, and adding a token that removes none never helps.
    while not (extendable := levels[-1].filter("errors > 0")).isEmpty():
        candidates = itemsets.filter(F.size("rule") == len(levels) + 1).union(
            _extend_itemsets(long_baskets, extendable, min_long_count)
        )
        index = _build_rule_index(candidates.distinct(), extendable)
        metrics = _compute_rule_metrics(
            _match_rules(basket_counts, index), index.columns, min_count
        )
        levels.append(
            checkpoint_step(
                metrics.filter("errors < part_errors").drop("part_errors"), "url-level"
            )
        )

    rules = reduce(DataFrame.unionByName, levels).filter("confidence > to_beat")
    confident_rules = rules.filter(F.col("confidence") >= min_confidence)
    return checkpoint_step(
        confident_rules.select("rule", "anchor", "support", "confidence"), "url-rules"
    )


def classify_urls(
    pages: DataFrame, curated_rules: Mapping[str, str], mined_rules: DataFrame
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    ``rule`` is the matching entry in ``curated_rules``, whose verdict (``allow`` or ``block``) takes
    precedence. Other pages are blocked if a mined rule matches. ``mined_rule`` is the highest-confidence
    match, with ties broken by higher support, then by name. Classification depends only on ``url``, with
    no length limit. A URL that is null or lacks ``://`` has an empty host and path, matches nothing and
    is allowed.
    """
    url = F.col("url")
    parsed = stash_columns(
        pages,
        host=url_host(url),
        path=url_path(url),
        entry=match_list_entry(url, curated_rules),
        tokens=url_tokens(url),
    )
    best_match = F.min(
        F.struct(-F.col("confidence"), -F.col("support"), "rule", "confidence")
    ).alias("match")
    matches = checkpoint_step(
        _match_rules(parsed.select("tokens").distinct(), mined_rules)
        .groupBy("tokens")
        .agg(best_match),
        "url-matches",
    )
    outputs = {
        "rule": F.col("entry.rule"),
        "verdict": F.coalesce(
            "entry.verdict", F.when(F.isnull("match"), "allow").otherwise("block")
        ),
        "mined_rule": F.array_join("match.rule", " "),
        "confidence": F.col("match.confidence"),
    }
    return restore_columns(
        lookup_join(parsed, matches, "tokens").withColumns(outputs),
        pages,
        "host",
        "path",
        *outputs,
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _drop_rare_tokens(df: DataFrame, min_count: int) -> DataFrame:
    """Keep only ``tokens`` found in at least ``min_count`` blocked rows. Rarer tokens can't be part of a rule."""
    counts = (
        df.filter("blocked")
        .select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
    )
    frequent_tokens = [
        row.token for row in counts.filter(F.col("count") >= min_count).collect()
    ]
    return df.withColumn(
        "tokens",
        F.sort_array(F.filter("tokens", lambda token: token.isin(frequent_tokens))),
    )


def _compute_rule_metrics(
    matches: DataFrame, keys: list[str], min_count: int
) -> DataFrame:
    """Compute ``support``, ``confidence`` and ``errors`` (allowed URLs matched) for rules with enough support."""
    counts = matches.groupBy(*keys).agg(
        F.sum("n_blocked").alias("support"), F.sum("n_allowed").alias("errors")
    )
    return counts.filter(F.col("support") >= min_count).withColumn(
        "confidence", F.expr("support / (support + errors)")
    )


def _extend_itemsets(
    basket_counts: DataFrame, parts: DataFrame, min_count: float
) -> DataFrame:
    """Extend each itemset in ``parts`` by one token that sorts after its last, requiring ``min_count`` support."""
    extension_tokens = F.filter(
        "tokens", lambda token: token > F.element_at("rule", -1)
    )
    extended = _match_rules(basket_counts, parts.select("rule", "anchor")).withColumn(
        "token", F.explode(extension_tokens)
    )
    counts = extended.groupBy(F.concat("rule", F.array("token")).alias("rule")).agg(
        F.sum("n_blocked").alias("support")
    )
    return counts.filter(F.col("support") >= min_count).select("rule")


def _build_rule_index(candidates: DataFrame, parts: DataFrame) -> DataFrame:
    """Keep candidate k-itemsets whose (k-1)-subsets are all in ``parts``, with the best metrics of those subsets.

    Each rule is indexed by its rarest token to limit join fan-out on common tokens.
    """
    subsets = F.transform("rule", lambda token: F.array_remove("rule", token))
    joined = candidates.withColumn("part", F.explode(subsets)).join(
        parts.withColumnRenamed("rule", "part"), "part"
    )
    subset_metrics = joined.groupBy("rule").agg(
        F.count("*").alias("n_parts"),
        F.min(F.struct("rarity", "anchor"))["anchor"].alias("anchor"),
        F.min("rarity").alias("rarity"),
        F.min("errors").alias("part_errors"),
        F.max(F.greatest("confidence", "to_beat")).alias("to_beat"),
    )
    return checkpoint_step(
        subset_metrics.filter(F.col("n_parts") == F.size("rule")).drop("n_parts"),
        "url-index",
    )


def _match_rules(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to every rule that is a subset of its ``tokens``, using the anchor token as the join key."""
    candidates = df.withColumn("anchor", F.explode("tokens")).join(index, "anchor")
    return candidates.filter(F.size(F.array_except("rule", "tokens")) == 0)
