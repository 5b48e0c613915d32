"""Column expressions for extracting attributes and element text from stored HTML pages.

Pages are tokenized into tags and text in a single pass. Patterns are possessive and truncated tags are consumed like
complete ones, which prevents catastrophic backtracking and stack overflows. Elements may be nested to any depth,
unclosed elements extend to the end of the page, and lookups with no match return null.
"""

import html
import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions import as_column
from tallyforge.functions.arrays import let
from tallyforge.functions.strings import extract_first_match

_QUOTED_VALUE_PATTERN = r""""[^"]*+"|'[^']*+'"""
_TAG_BODY_PATTERN = rf"</?[A-Za-z](?:[^<>=]++|=\s*+(?:{_QUOTED_VALUE_PATTERN})?+)*+"
_HIDDEN_MARKUP_PATTERN = r"<(?is:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z))"
_ENTITY_PATTERN = r"\A&(#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++;?)"

# Named HTML5 entities, plus the numeric references that browsers interpret as Windows-1252.
_ENTITY_MAP_JSON = json.dumps(
    html5 | {f"#{code}": html.unescape(f"&#{code};") for code in range(0x80, 0xA0)}
)


def strip_hidden_markup(page: Column | str) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return F.regexp_replace(page, _HIDDEN_MARKUP_PATTERN, "")


def _decode_entity(entity: Column) -> Column:
    """Decode a single HTML entity, returning null if it is not recognised."""
    entity_map = F.parse_json(F.lit(_ENTITY_MAP_JSON)).cast("map<string, string>")
    digits = extract_first_match(entity, r"\A#[xX]?0*+([0-9A-Fa-f]{1,7});?\z")
    code = (
        F.when(F.lower(entity).startswith("#x"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("int")
    )

    def decode_code_point(code_point: Column) -> Column:
        is_valid = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        character = F.when(
            is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )
        return F.coalesce(
            entity_map[F.format_string("#%d", code_point)],
            character,
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )

    return F.when(entity.startswith("#"), let(code, decode_code_point)).otherwise(
        entity_map[entity]
    )


def decode_entities(text: Column | str) -> Column:
    """Decode HTML entities and trim leading and trailing whitespace."""

    def decode_leading_entity(piece: Column) -> Column:
        decoded = let(extract_first_match(piece, _ENTITY_PATTERN), _decode_entity)
        return F.coalesce(
            F.concat(decoded, F.regexp_replace(piece, _ENTITY_PATTERN, "")), piece
        )

    def unescape(raw_text: Column) -> Column:
        segments = F.transform(F.split(raw_text, "(?=&)"), decode_leading_entity)
        return F.when(raw_text.contains("&"), F.array_join(segments, "")).otherwise(
            raw_text
        )

    return F.regexp_replace(
        let(as_column(text), unescape), r"(?U)\A\s++|(?<!\s)\s++\z", ""
    )


def html_to_text(markup: Column | str) -> Column:
    """Convert HTML to plain text by stripping complete tags and decoding entities."""
    return decode_entities(
        F.regexp_replace(markup, f"{_TAG_BODY_PATTERN}>|({_TAG_BODY_PATTERN})", "$1")
    )


def _tokenize_html(page: Column | str) -> Column:
    """Split a page into an array of tag and text tokens."""
    return F.regexp_extract_all(
        as_column(page), F.lit(f"{_TAG_BODY_PATTERN}>?|[^<]++|<"), 0
    )


def _parse_attribute(opening_tag: Column, name: str) -> Column:
    name_pattern = rf"(?i:{name})\s*+=\s*+"
    value_pattern = rf"{_QUOTED_VALUE_PATTERN}|[^\s>]*+"
    raw_value = extract_first_match(
        opening_tag,
        rf"\A(?:[\s/]++|(?!{name_pattern})[^\s/>=]++|=\s*+(?:{value_pattern}))*+{name_pattern}({value_pattern})",
    )
    return F.regexp_replace(raw_value, r"""\A["']|["']\z""", "")


def _is_opening_tag(piece: Column, tag: str, **where: str) -> Column:
    """Check whether a token is an opening ``tag`` with the attribute values in ``where``.

    ``class_`` matches any one of the element's classes.
    """
    is_match = piece.rlike(rf"\A<(?i:{tag})[\s/>]") & piece.endswith(">")
    for name, expected in where.items():
        actual = _parse_attribute(piece, name.rstrip("_"))
        is_match &= (
            actual.rlike(rf"(?<!\S){re.escape(expected)}(?!\S)")
            if name == "class_"
            else actual == expected
        )
    return is_match


def _find_elements(tokens: Column, tag: str) -> Column:
    """Return the opening (``start``) and closing (``end``) token indices of each ``tag`` element, in document order.

    Nesting depth is derived from the number of preceding opening and closing tags. Sorting by depth places each
    opening tag immediately before its matching closing tag.
    """
    indices = F.array_compact(
        F.transform(
            tokens,
            lambda piece, token_idx: F.when(
                piece.rlike(rf"\A</?(?i:{tag})[\s/>]"), token_idx
            ),
        )
    )
    tags = F.transform(
        indices,
        lambda token_idx, tag_idx: F.struct(
            token_idx.alias("at"), tag_idx.alias("turn")
        ),
    )

    def sort_by_depth(tags: Column) -> Column:
        opening_tags = F.filter(
            tags, lambda entry: ~tokens[entry["at"]].startswith("</")
        )
        closing_tags = F.filter(
            tags, lambda entry: tokens[entry["at"]].startswith("</")
        )
        opening_keys = F.transform(
            opening_tags, lambda entry, i: F.array(2 * i - entry["turn"], entry["at"])
        )
        closing_keys = F.transform(
            closing_tags,
            lambda entry, i: F.array(entry["turn"] - 2 * i - 1, entry["at"]),
        )
        return F.sort_array(F.concat(opening_keys, closing_keys))

    def pair_tags(sorted_tags: Column) -> Column:
        def build_span(entry: Column, i: Column) -> Column:
            next_entry = F.get(sorted_tags, i + 1)
            end = F.when(next_entry[0] == entry[0], next_entry[1]).otherwise(
                F.size(tokens)
            )
            return F.when(
                ~tokens[entry[1]].startswith("</"),
                F.struct(entry[1].alias("start"), end.alias("end")),
            )

        return F.sort_array(F.array_compact(F.transform(sorted_tags, build_span)))

    return let(let(tags, sort_by_depth), pair_tags)


def _filter_elements(
    tokens: Column, elements: Column, tag: str, **where: str
) -> Column:
    return F.filter(
        elements,
        lambda element: _is_opening_tag(tokens[element["start"]], tag, **where),
    )


def _inner_html(tokens: Column, element: Column) -> Column:
    # Look up tokens by index because slice would first copy the page's entire token array.
    start, end = element["start"], element["end"]
    inner_tokens = F.transform(
        F.sequence(start + 1, end), lambda i: F.when(i < end, tokens[i])
    )
    return F.array_join(inner_tokens, "")


def extract_attribute(
    page: Column | str, tag: str, attribute: str, **where: str
) -> Column:
    """Return the raw ``attribute`` value of the first ``tag`` matching ``where`` (use ``class_`` for class)."""
    return _parse_attribute(
        F.get(
            F.filter(
                _tokenize_html(page), lambda piece: _is_opening_tag(piece, tag, **where)
            ),
            0,
        ),
        attribute,
    )


def extract_inner_html(page: Column | str, tag: str, **where: str) -> Column:
    """Return the inner HTML of the first ``tag`` element whose attributes match ``where``."""

    def extract_content(tokens: Column) -> Column:
        first_match = F.get(
            _filter_elements(tokens, _find_elements(tokens, tag), tag, **where), 0
        )
        return let(first_match, lambda element: _inner_html(tokens, element))

    return let(_tokenize_html(page), extract_content)


def extract_labelled_value(page: Column | str, label: str) -> Column:
    """Return the inner HTML of the first ``div.value`` after the last ``div.label`` whose text equals ``label``.

    When label divs are nested, only the innermost is considered.
    """

    def find_last_label_end(tokens: Column, labels: Column) -> Column:
        def matches_label(div: Column, i: Column) -> Column:
            is_innermost = F.coalesce(
                F.get(labels, i + 1)["start"] > div["end"], F.lit(True)
            )
            return is_innermost & (html_to_text(_inner_html(tokens, div)) == label)

        return F.try_element_at(F.filter(labels, matches_label), F.lit(-1))["end"]

    def extract_value(tokens: Column, divs: Column) -> Column:
        label_end = let(
            _filter_elements(tokens, divs, "div", class_="label"),
            lambda labels: find_last_label_end(tokens, labels),
        )
        following_divs = let(
            label_end, lambda end: F.filter(divs, lambda div: div["start"] > end)
        )
        return let(
            F.get(_filter_elements(tokens, following_divs, "div", class_="value"), 0),
            lambda div: _inner_html(tokens, div),
        )

    return let(
        _tokenize_html(page),
        lambda tokens: let(
            _find_elements(tokens, "div"), lambda divs: extract_value(tokens, divs)
        ),
    )
