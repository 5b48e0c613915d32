"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.deobfuscation import PII_CANDIDATE_PATTERN, normalise
from tallyforge.llm.frames import text_udf

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("disguised", pa.bool_()),
        ]
    )
)


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_ipv4(match: re.Match) -> bool:
    if not match[1]:
        return False
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII type to its regex and match validator. The email and IP patterns also consume incomplete prefixes,
# which the validator rejects; otherwise the regex would retry from each character and take quadratic time.
DETECTORS: dict[str, tuple[re.Pattern, Callable[[re.Match], object]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PII_TYPES = tuple(DETECTORS)


def _match_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    for pii_type, (pattern, is_valid) in DETECTORS.items():
        if pii_type != "email" or "@" in text:
            yield from (
                (pii_type, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            )


def _find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    plain_spans = set(_match_identifiers(text))
    deobfuscated_spans = set()
    normalised = normalise(text)
    if normalised.text != text:
        deobfuscated_spans = {
            (pii_type, *normalised.source_span(start, end))
            for pii_type, start, end in _match_identifiers(normalised.text)
        }
    sorted_spans = sorted(
        plain_spans | deobfuscated_spans,
        key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]),
    )
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _filter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, PII_CANDIDATE_PATTERN))
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist())


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    spans_by_row = {
        row: _find_spans(text) for row, text in _filter_candidate_texts(texts)
    }
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
    )


def _redact_batch(texts: pa.Array) -> pa.Array:
    redacted = texts.to_pylist()
    for row, text in _filter_candidate_texts(texts):
        parts, cursor = [], 0
        for pii_type, start, end, _ in _find_spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{pii_type.upper()}>"]
            cursor = max(cursor, end)
        redacted[row] = "".join(parts) + text[cursor:]
    return pa.array(redacted, pa.string())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each row's full ``text``, without a shuffle.

    Detectors run on the raw text, and again after normalising homoglyphs, spelled-out digits and obfuscated at signs
    and dots. Matches found only in the second pass are mapped back to source offsets and flagged as ``disguised``.
    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted by start, then in
    ``PII_TYPES`` order.

    Null and empty texts have no spans. All rows, including duplicates, and all other columns are preserved.
    """
    schema = (
        "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    )
    return docs.withColumn("spans", text_udf(_find_spans_batch, schema))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the PII detected by ``find_personal_data`` with placeholders such as ``<EMAIL>``. Null text stays null.

    Overlapping spans are merged into one placeholder, which uses the type of the first span.
    """
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), text_udf(_redact_batch, "string"))
    )
