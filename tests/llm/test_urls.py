"""Tests for URL classification and block rule mining. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_sample_rows, add_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.urls import classify_urls, mine_block_rules, url_tokens
from tillhouse.runtime import create_small_df

LABELLED_SCHEMA = "url string, blocked boolean"


def make_pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id bigint, url string")


def make_labelled_urls(seed, size):
    """Yield (url, blocked) pairs, blocking casino hosts and paths with both "free" and "download" (neither alone)."""
    rng = random.Random(seed)
    for index in range(size):
        site = rng.choice(["news", "wiki", "shop", "blog", "casino"])
        modifier = rng.choice(["free", "new", "best"])
        resource = rng.choice(["download", "article", "video"])
        url = f"https://{site}.example.{rng.choice(['net', 'test'])}/{modifier}-{resource}/{index}"
        yield url, site == "casino" or (modifier, resource) == ("free", "download")


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_block_rules(create_small_df(spark, [], LABELLED_SCHEMA))


def test_mined_rules_match_brute_force(spark, without_broadcasts):
    rng = random.Random(0)
    labelled_df = create_small_df(
        spark,
        [
            (url, is_blocked != (rng.random() < 0.05))
            for url, is_blocked in make_labelled_urls(0, 2_000)
        ],
        LABELLED_SCHEMA,
    )
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, is_blocked in labelled_df.select(
        url_tokens(F.col("url")), "blocked"
    ).collect():
        itemsets = [
            itemset
            for size in range(len(tokens))
            for itemset in combinations(sorted(tokens), size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    strong_rules = {
        rule: n / total_counts[rule]
        for rule, n in blocked_counts.items()
        if n >= 40 and n / total_counts[rule] >= 0.8
    }
    expected = [
        (list(rule), blocked_counts[rule], confidence)
        for rule, confidence in strong_rules.items()
        if not any(
            set(other_rule) < set(rule) and strong_rules[other_rule] >= confidence
            for other_rule in strong_rules
        )
    ]
    rules_df = mine_block_rules(labelled_df, min_support=0.02)
    assert sorted(rules_df.drop("anchor").collect()) == sorted(expected)

    urls, labels = zip(*make_labelled_urls(1, 500), strict=True)
    assert (
        tuple(
            row.verdict == "block"
            for row in sorted(
                classify_urls(make_pages(spark, urls), {}, rules_df).collect()
            )
        )
        == labels
    )


def test_listed_urls_override_mined_rules_and_long_urls_are_not_truncated(spark):
    filler = "/".join(a + b for a in "abcdefgh" for b in "abcde")
    rows = [
        (f"http://a.test/{filler}/{suffix}", suffix == "spam")
        for suffix in ["spam", "ham"] * 10
    ]
    rules_df = mine_block_rules(
        create_small_df(
            spark, [*rows, (None, True), ("http://a.test/spam", None)], LABELLED_SCHEMA
        )
    )
    urls = [
        f"http://b.test/{filler}/{'x' * 100_000}/spam",
        "http://safe.test/spam",
        f"http://a.test/{filler}",
    ]
    classified_rows = sorted(
        classify_urls(
            make_pages(spark, urls), {"safe.test/": "allow"}, rules_df
        ).collect()
    )
    expected = [
        (None, "block", "path:spam"),
        ("safe.test/", "allow", "path:spam"),
        (None, "allow", None),
    ]
    assert [
        (row.rule, row.verdict, row.mined_rule) for row in classified_rows
    ] == expected


def test_mines_rules_regardless_of_token_distance(spark):
    slug = "-".join(a + b for a in "abcd" for b in "abcde")
    variants = [
        (site, key) for site in ("shop", "news") for key in ("affiliate", "page")
    ]
    rows = [
        (f"http://{site}.test/{slug}?{key}=1", (site, key) == variants[0])
        for site, key in variants
    ]
    rules_df = mine_block_rules(create_small_df(spark, rows * 10, LABELLED_SCHEMA))
    assert rules_df.drop("anchor").collect() == [
        (["host:shop", "query:affiliate"], 10, 1.0)
    ]
    classified_rows = sorted(
        classify_urls(
            make_pages(spark, [url for url, _ in rows]), {}, rules_df
        ).collect()
    )
    assert [row.verdict for row in classified_rows] == [
        "block",
        "allow",
        "allow",
        "allow",
    ]

    no_slug_rows = [(url.replace(slug, ""), is_blocked) for url, is_blocked in rows]
    same_slug_rows = [
        (f"http://wiki.test/{slug}", is_blocked) for is_blocked in (True, False)
    ]
    combined_rules_df = mine_block_rules(
        create_small_df(
            spark, (rows + no_slug_rows + same_slug_rows) * 10, LABELLED_SCHEMA
        ),
        min_rows=20,
    )
    assert combined_rules_df.drop("anchor").collect() == [
        (["host:shop", "query:affiliate"], 20, 1.0)
    ]


def test_rule_length_is_not_capped(spark):
    variants = product(
        ("www", "cdn"), ("shop", "news"), ("test", "invalid"), ("ads", "help")
    )
    rows = [
        ("http://{}.{}.{}/{}".format(*variant), index == 0)
        for index, variant in enumerate(variants)
    ]
    rules_df = mine_block_rules(create_small_df(spark, rows * 5, LABELLED_SCHEMA))
    assert rules_df.drop("anchor").collect() == [
        (["host:shop", "host:test", "host:www", "path:ads"], 5, 1.0)
    ]


def test_parses_host_and_path_and_selects_longest_match(spark, no_rules):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "http://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/a\nb": ("com", "/de/a\nb", "com/de/", "block"),
        "http://É.com/fr/http://x.com/de/": (
            "É.com",
            "/fr/http://x.com/de/",
            "com/fr/",
            "allow",
        ),
        "file:///de/": ("", "/de/", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages(spark, cases), queries.LISTED_URLS, no_rules
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified_df.collect()
    } == cases


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, no_rules):
    pages_df = create_small_df(
        spark, [(None, "http://a.org/")] * 2, "page_id bigint, url string"
    )
    classified_df = classify_urls(
        add_conflicting_columns(pages_df, "tokens", "match", "rule"),
        queries.LISTED_URLS,
        no_rules,
    )
    assert (
        classified_df.select("tokens", "match", "rule").collect()
        == [("tokens", "match", "org/")] * 2
    )
    assert classify_urls(pages_df.limit(0), {}, no_rules).collect() == []


def test_classifies_every_sample_page(spark, sample_data):
    rows = queries.url_verdicts(spark, sample_data).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in read_sample_rows(sample_data, "pages")
    )
    assert all(
        row.verdict
        == queries.LISTED_URLS.get(row.rule, "block" if row.mined_rule else "allow")
        for row in rows
    )
    assert any(row.mined_rule for row in rows)
