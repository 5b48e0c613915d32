"""Test cross-site boilerplate removal against a pure-Python reference implementation."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyforge.llm.boilerplate import (
    WHITESPACE,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tallyforge.llm.queries import boilerplate_removal
from tests.llm.corpus import EDGE_CASE_TEXTS, read_parquet_rows, table

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_remove_boilerplate(rows: list[tuple], min_sites: int) -> Counter:
    sites_by_line = defaultdict(set)
    cleaned = Counter()
    for _, text, site in rows:
        for line in filter(
            None, (line.strip(WHITESPACE) for line in (text or "").split("\n"))
        ):
            sites_by_line[line].add(site)
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE)]) < min_sites
        ]
        cleaned[
            doc_id, len(lines) - len(content_lines), text and "\n".join(content_lines)
        ] += 1
    return cleaned


def test_query_matches_brute_force(spark, medium):
    result = boilerplate_removal(spark, medium)
    assert Counter(result.collect()) == reference_remove_boilerplate(
        read_parquet_rows(medium, "documents", "doc_id", "text", "source"), 5
    )


def test_handles_edge_cases_and_min_sites_threshold(spark):
    rows = [
        (1, "menu\nfirst\n\ntwo sites\nmenu", "a"),
        (1, "menu\nfirst\n\ntwo sites\nmenu", "a"),
        (2, " menu\r\n\ntwo sites", ""),
        (None, "\nmenu\nunnamed", None),
        (None, "menu", None),
        (3, "menu\nbody\n" * 50_000, "a"),
        *((10 + i, "one busy site", "a") for i in range(50)),
        *((100 + i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == docs.columns
    actual = Counter(
        cleaned.filter("key = 'extra'").select("doc_id", "n_removed", "text").collect()
    )
    assert actual == reference_remove_boilerplate(rows, 3)
    assert actual[1, 2, "first\n\ntwo sites"] == 2
    assert remove_boilerplate(table(spark, [], DOCS_SCHEMA)).count() == 0


def test_count_copies_once_preserves_mirrored_articles(spark):
    rows = [
        (i, text, f"site{i}")
        for i in range(3)
        for text in ("article\nfooter", f"own {i}\nfooter")
    ]
    cleaned = remove_boilerplate(
        table(spark, rows, DOCS_SCHEMA), min_sites=3, count_copies_once=True
    )
    assert sorted(row.text for row in cleaned.collect()) == ["article"] * 3 + [
        "own 0",
        "own 1",
        "own 2",
    ]


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    lines = spark.range(900, 1100).union(spark.range(5000, 5001)).toDF("line")
    occurrences = lines.select(
        "line", F.explode(F.sequence(F.lit(1), "line")).alias("turn")
    )
    result = find_boilerplate_lines(
        occurrences.select("line", F.xxhash64("line", "turn").alias("site")),
        1000,
        precision=8,
    )
    *near_threshold, far_above_threshold = sorted(result.collect())
    assert near_threshold == [
        (site_count, site_count, True) for site_count in range(1000, 1100)
    ]
    assert (far_above_threshold.line, far_above_threshold.is_exact) == (5000, False)
