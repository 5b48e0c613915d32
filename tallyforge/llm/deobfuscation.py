"""Transducers that reverse common obfuscations of addresses and numbers while tracking source character offsets."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np

# Cyrillic and Greek letters mapped to their Latin homoglyphs.
_CONFUSABLES = {
    "авекмнорстухіјѕ": "abekmhopctyxijs",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορτυ": "aikvoptu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
}

# Soft hyphen, zero-width space, non-joiner, joiner, word joiner and byte order mark.
_INVISIBLE_CHARS = map(chr, (0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))

# Unicode ranges with ASCII variants: spaces and dashes, enclosed, small, full-width and mathematical characters.
_STYLED_CHAR_RANGES = (
    (0xA0, 0xA1),
    (0x2000, 0x2030),
    (0x2460, 0x2500),
    (0xFE50, 0xFE70),
    (0xFF00, 0xFF60),
    (0x1D400, 0x1D800),
)

DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# A plain "at" is an ordinary word, so it is rewritten only before an obfuscated domain with one of these TLDs.
_COMMON_TLDS = "com|org|net|edu|gov|info|io|de|es|fr|uk"


def _build_homoglyph_map() -> dict[str, str]:
    mapping = dict.fromkeys(_INVISIBLE_CHARS, "")
    for confusables, latin in _CONFUSABLES.items():
        mapping.update(zip(confusables, latin, strict=True))
    for char in map(
        chr, chain.from_iterable(range(*block) for block in _STYLED_CHAR_RANGES)
    ):
        normalised = (
            "-"
            if unicodedata.category(char) == "Pd"
            else unicodedata.normalize("NFKC", char)
        )
        if len(normalised) == 1 and normalised.isascii():
            mapping[char] = normalised
    return mapping | {
        char: str(int(char))
        for char in map(chr, range(0x80, 0x10000))
        if char.isdecimal()
    }


HOMOGLYPHS = _build_homoglyph_map()


@dataclass(frozen=True)
class TracedText:
    """Text with an offset mapping: character i corresponds to the source span ``starts[i]:ends[i]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, source: str) -> "TracedText":
        offsets = np.arange(len(source) + 1)
        return cls(source, offsets[:-1], offsets[1:])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of ``pattern`` with a single character or the empty string."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, traced: TracedText) -> TracedText:
        keep_mask = np.ones(len(traced.text), bool)
        ends = traced.ends.copy()

        def replace_match(match: re.Match) -> str:
            replacement, (start, end) = self.output(match), match.span()
            keep_mask[start + len(replacement) : end] = False
            ends[start] = ends[end - 1]
            return replacement

        text = self.pattern.sub(replace_match, traced.text)
        return TracedText(text, traced.starts[keep_mask], ends[keep_mask])


def _bracketed_pattern(word: str) -> str:
    return rf" ?[\[({{<] ?(?:{word}) ?[\])}}>] ?"


_DIGIT_NAME_PATTERN = "|".join(DIGIT_NAMES)
_DOT_PATTERN = rf"(?:{_bracketed_pattern(r'dot|\.')}| dot )"
_PLAIN_AT_PATTERN = rf" at (?=(?:[a-z0-9.-]++{_DOT_PATTERN})+(?:{_COMMON_TLDS})\b)"
_REGEX_FLAGS = re.IGNORECASE | re.ASCII

TRANSDUCERS = (
    Transducer(
        re.compile(rf"(?=[^\x00-\x7f])[{''.join(HOMOGLYPHS)}]"),
        lambda match: HOMOGLYPHS[match[0]],
    ),
    Transducer(
        re.compile(
            rf"\b({_DIGIT_NAME_PATTERN})\b(?:[ -](?=(?:{_DIGIT_NAME_PATTERN})\b))?",
            _REGEX_FLAGS,
        ),
        lambda match: str(DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(re.compile(r"\bplus (?=[0-9])", _REGEX_FLAGS), lambda match: "+"),
    Transducer(
        re.compile(
            rf"{_bracketed_pattern('at|@')}| @ (?=[a-z])|{_PLAIN_AT_PATTERN}",
            _REGEX_FLAGS,
        ),
        lambda match: "@",
    ),
    Transducer(
        re.compile(rf"(?<=\w){_DOT_PATTERN}(?=\w)", _REGEX_FLAGS), lambda match: "."
    ),
)

# Matches any text that contains a digit or an at sign after normalisation. Avoids lookarounds for Arrow compatibility.
PII_CANDIDATE_PATTERN = rf"[0-9@{''.join(HOMOGLYPHS)}]|(?i:\b(?:{_DIGIT_NAME_PATTERN})\b|{_bracketed_pattern('at')}|{_DOT_PATTERN})"


def normalise(source: str) -> TracedText:
    """Apply all transducers to ``source`` in sequence."""
    traced = TracedText.of(source)
    for transducer in TRANSDUCERS:
        traced = transducer.apply(traced)
    return traced
