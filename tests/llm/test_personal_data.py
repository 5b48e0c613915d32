"""Tests for PII detection against reference regexes and on obfuscated text. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tallyforge.llm.deobfuscation import PII_CANDIDATE_PATTERN, normalise
from tallyforge.llm.personal_data import find_personal_data, redact_personal_data
from tallyforge.llm.queries import personal_data_findings
from tests.llm.corpus import EDGE_CASE_TEXTS, read_parquet_rows, table
from tests.support import write_table


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            map(
                int,
                "".join(
                    str(int(digit) * (1 + i % 2))
                    for i, digit in enumerate(reversed(number))
                ),
            )
        )
        % 10
        == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]
FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    ".1",
    "0255",
    ".256",
    "4111",
    "0000",
    "+1",
    "-",
    " ",
    "(",
    "😀",
    "٣",
]
OBFUSCATION_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    "(dot)",
    "com",
    "one",
    "Two ",
    "plus ",
    "１",
    "\N{ZERO WIDTH SPACE}",
]
OBFUSCATED_EXAMPLES = {
    "kim [at] example (dot) org": "email",
    "kim dot lee AT mail dot example dot com": "email",
    "kim\N{FULLWIDTH COMMERCIAL AT}ex\N{CYRILLIC SMALL LETTER A}mple.org": "email",
    "one nine two dot zero dot two dot 77": "ip",
    "４１１１ 1111\N{ZERO WIDTH SPACE}1111\N{EN DASH}1111": "card",
    "plus one five five five zero one zero 01 nine nine": "phone",
}


def reference_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for *_, span in matches]


def test_query_matches_reference_patterns_and_preserves_their_spans(
    spark, medium, tmp_path
):
    rng = random.Random(10)
    synthetic_texts = [
        "".join(rng.choices(FRAGMENTS * 4 + OBFUSCATION_FRAGMENTS, k=60))
        for _ in range(2000)
    ]
    texts = dict(
        [
            *read_parquet_rows(medium, "documents", "doc_id", "text"),
            *enumerate([None, *synthetic_texts], 5000),
        ]
    )
    data_dir = write_table(
        tmp_path,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
    )
    findings = personal_data_findings(spark, data_dir).collect()
    assert len(findings) == len(texts)
    assert all(any(row[column] for row in findings) for column in range(1, 5))
    for row in findings:
        spans = reference_spans(texts[row.doc_id])
        assert row[1:5] == tuple(
            ",".join(spans).count(kind) for kind, *_ in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_obfuscated_spans_use_source_text_offsets(spark):
    rows = [
        (i, f"😀 one more: {sample}, bye")
        for i, sample in enumerate(OBFUSCATED_EXAMPLES)
    ]
    rows += [
        (None, "look at the dot product of one or two"),
        (None, "meet us at example.com"),
    ]
    findings = find_personal_data(table(spark, rows)).collect()
    spans = [
        (row.text[span.start : span.end], span.kind, span.disguised)
        for row in findings
        for span in row.spans
    ]
    assert sorted(spans) == sorted(
        (sample, kind, True) for sample, kind in OBFUSCATED_EXAMPLES.items()
    )


@given(st.lists(st.sampled_from(["a", " ", ".", *OBFUSCATION_FRAGMENTS])).map("".join))
def test_offsets_are_monotonic_and_prefilter_has_no_false_negatives(source):
    normalised = normalise(source)
    assert len(normalised.text) == len(normalised.starts)
    assert (normalised.starts < normalised.ends).all() and (
        normalised.ends[:-1] <= normalised.starts[1:]
    ).all()
    assert re.search(PII_CANDIDATE_PATTERN, source, re.ASCII) or not re.search(
        "[0-9@]", normalised.text
    )


def test_redaction_handles_edge_cases_and_long_texts(spark):
    filler = "x" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1 "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, filler + "kim@example.org"),
        *[(9, "+1 555 010 0199 or 192.0.2.1@a.bc.")] * 2,
    ]
    redacted_df = redact_personal_data(table(spark, rows)).filter("spans = 'extra'")
    expected = [*EDGE_CASE_TEXTS, filler + "<EMAIL>", *["<PHONE> or <EMAIL>."] * 2]
    assert Counter(row.text for row in redacted_df.collect()) == Counter(expected)
    assert find_personal_data(table(spark, [])).count() == 0
