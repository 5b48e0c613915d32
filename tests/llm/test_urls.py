"""Tests for URL rule matching against a string-based reference and rule mining against brute-force itemset counts."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from tallyforge.llm.queries import URL_LIST_RULES, url_verdicts
from tallyforge.llm.urls import classify_urls, mine_block_rules, url_tokens
from tests.llm.corpus import read_parquet_rows, table
from tests.support import assert_same_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
URL_RULES_SCHEMA = "host string, path string, verdict string"


def reference_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in URL_LIST_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Build synthetic URLs blocked by one host token or by a pair of individually benign tokens."""
    rng, rows = random.Random(9), []
    for i in range(600):
        host = rng.choice(["casino", "free", "news", "wiki"])
        page = rng.choice(["pills", "maps", "jobs"])
        should_block = host == "casino" or (host, page) == ("free", "pills")
        rows.append(
            (
                f"https://{host}.example.org/{page}/{i}",
                should_block != (rng.random() < 0.02),
            )
        )
    return table(spark, rows, LABELLED_URLS_SCHEMA)


@pytest.fixture(scope="module")
def mined(spark, labelled):
    nulls_df = table(
        spark,
        [(None, True), ("http://casino.example.org/", None)],
        LABELLED_URLS_SCHEMA,
    )
    return mine_block_rules(labelled.union(labelled).union(nulls_df))


def test_mined_rules_are_minimal_high_confidence_itemsets(labelled, mined):
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, blocked in labelled.select(url_tokens("url"), "blocked").collect():
        subsets = [
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * blocked)
    rules = [
        subset
        for subset in blocked_counts
        if blocked_counts[subset] >= 5
        and blocked_counts[subset] / total_counts[subset] >= 0.9
    ]
    minimal_rules = [
        rule for rule in rules if not any(set(other) < set(rule) for other in rules)
    ]
    assert sorted(minimal_rules) == [("host:casino",), ("host:free", "path:pills")]
    actual = [
        (tuple(sorted(rule.tokens)), rule.support, rule.confidence)
        for rule in mined.collect()
    ]
    assert_same_rows(
        actual,
        [
            (rule, blocked_counts[rule], blocked_counts[rule] / total_counts[rule])
            for rule in minimal_rules
        ],
    )


def test_classification_uses_longest_list_match_and_falls_back_to_mined_rules(
    spark, mined
):
    mined_matches = ["http://CASINO.example.org", "ftp://free.example.de/a/pills?x"]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://WWW.Example.com/en/x?y#z",
        "http://a.www.example.com/en/",
    ]
    urls += [
        "http://badexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://É.net/es/",
    ]
    urls += [
        "http://example.com",
        "http://net?/fr/",
        "a://b://c",
        "http://casino.example.com/",
        "http://free.org/maps",
    ]
    urls += [
        *mined_matches,
        *["http://example.com/en/\n"] * 30,
        "http://" + "a." * 50_000 + "net/fr/" + "b/" * 50_000,
    ]
    pages_df = table(spark, [(url,) for url in urls], "url string")
    list_rules_df = table(spark, URL_LIST_RULES, URL_RULES_SCHEMA)
    classified_df = (
        classify_urls(pages_df, list_rules_df, mined)
        .filter("tokens = 'extra'")
        .select("host", "path", "rule", "verdict")
    )
    expected = [
        (
            *reference_rule_match(url)[:3],
            reference_rule_match(url)[3]
            or ("block" if url in mined_matches else "allow"),
        )
        for url in urls
    ]
    assert Counter(classified_df.collect()) == Counter(expected)
    assert classify_urls(pages_df.limit(0), list_rules_df.limit(0), mined).count() == 0


def test_long_urls_avoid_combinatorial_explosion_and_empty_labels_yield_no_rules(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    rules_df = mine_block_rules(
        table(
            spark,
            [(f"http://x/{path}/{i}", True) for i in range(9)],
            LABELLED_URLS_SCHEMA,
        )
    )
    assert [len(rule.tokens) for rule in rules_df.collect()] == [1] * 65
    assert mine_block_rules(table(spark, [], LABELLED_URLS_SCHEMA)).count() == 0


def test_finds_predictive_pair_among_many_higher_confidence_tokens(spark):
    # Synthetic URLs built from two long templates and two tokens, each benign on its own.
    path, query = (
        [first + second for first in "abcde" for second in letters]
        for letters in ("abcdef", "ghijkl")
    )
    long_path = "/".join(path)
    long_query = "&".join(query)
    url_specs = [
        (f"free/pills/{long_path}?{long_query}", True, 9),
        (long_path, False, 2),
        (f"?{long_query}", False, 2),
    ]
    url_specs += [("free", False, 20), ("pills", False, 20)]
    rows = [
        (f"http://x/{i}/{suffix}", blocked)
        for suffix, blocked, copies in url_specs
        for i in range(copies)
    ]
    rules_df = mine_block_rules(table(spark, rows, LABELLED_URLS_SCHEMA))
    benign_groups = [
        ["path:free"],
        ["path:pills"],
        [f"path:{word}" for word in path],
        [f"query:{word}" for word in query],
    ]
    pairs = [
        tuple(sorted(pair))
        for group_pair in combinations(benign_groups, 2)
        for pair in product(*group_pair)
    ]
    actual = [
        (tuple(sorted(rule.tokens)), rule.support, rule.confidence)
        for rule in rules_df.collect()
    ]
    assert sorted(actual) == sorted((pair, 9, 1.0) for pair in pairs)
    pages_df = table(spark, [("http://y/free/pills",)], "url string")
    assert (
        classify_urls(pages_df, table(spark, [], URL_RULES_SCHEMA), rules_df)
        .first()
        .verdict
        == "block"
    )


@pytest.mark.parametrize("split", [{}, {"long_above": 0}, {"long_above": 13}])
def test_mines_all_rules_with_support_across_short_and_long_urls(spark, split):
    # Synthetic URLs of single-letter tokens, blocked by either of two itemsets, with 5% label noise.
    rng = random.Random(4)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(240):
        words = [word for word in "abcdefghijklm" if rng.random() < (0.4, 0.8)[i % 2]]
        blocked = (set("abc") <= set(words) or set("jklm") <= set(words)) != (
            rng.random() < 0.05
        )
        rows.append((f"http://{i}/{'/'.join(words)}", blocked))
        subsets = [
            subset
            for size in range(len(words))
            for subset in combinations(words, size + 1)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * blocked)
    minimal_rules = []
    for rule in sorted(blocked_counts, key=len):
        if (
            blocked_counts[rule] >= 5
            and blocked_counts[rule] / total_counts[rule] >= 0.9
            and not any(map(set(rule).issuperset, minimal_rules))
        ):
            minimal_rules.append(rule)
    rules = mine_block_rules(
        table(spark, rows, LABELLED_URLS_SCHEMA), **split
    ).collect()
    expected = [
        (
            [f"path:{word}" for word in rule],
            blocked_counts[rule],
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    ]
    assert sorted(
        (sorted(rule.tokens), rule.support, rule.confidence) for rule in rules
    ) == sorted(expected)


def test_query_applies_list_rules(spark, medium):
    urls = dict(read_parquet_rows(medium, "pages", "page_id", "url"))
    classified_rows = url_verdicts(spark, medium).collect()
    assert sorted(row.page_id for row in classified_rows) == sorted(urls)
    for row in classified_rows:
        *parts, verdict = reference_rule_match(urls[row.page_id])
        assert row[1:5] == (*parts, verdict or ("block" if row.mined_rule else "allow"))
