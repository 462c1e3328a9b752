"""Detect and redact PII: email addresses, IPv4 addresses, card numbers and phone numbers.

Each text is scanned in its original form and again after deobfuscation. Offsets are code point
positions in the original text, with exclusive ends. Null text has no spans. Each row is scanned
independently and in full, in linear time and without a shuffle. Empty input returns an empty
result.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import ComputedColumns, with_computed_columns
from salesmart.llm.columns import sanitize_text, get_unused_column_name
from salesmart.llm.deobfuscation import (
    PREFILTER_PATTERN,
    NormalisedText,
    build_homoglyph_table,
)

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_TLD_PATTERN = re.compile(r"\.[A-Za-z]{2,63}\Z")
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)


class Span(NamedTuple):
    """A PII match. ``disguised`` is true if it was found only in the normalised text."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add or replace ``spans``, the PII matches sorted by start, ``PII_TYPES`` order, then end.

    Spans may overlap: a number can match as both a card and a phone, and an obfuscated identifier
    can contain an unobfuscated one. An obfuscated span inside an unobfuscated span of the same type
    is redundant and is dropped.
    """
    homoglyphs = build_homoglyph_table()

    def find_spans(texts: pa.Array) -> ComputedColumns:
        return {"spans": [spans for _, spans in _scan_texts(texts, homoglyphs)]}

    return with_computed_columns(
        docs, sanitize_text(text_col), _SPANS_SCHEMA, find_spans
    )


def redact_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its type, such as "<email>".

    Overlapping spans are merged and use the first span's type.
    """
    homoglyphs = build_homoglyph_table()
    redacted_col = get_unused_column_name(docs, "redacted")

    def redact_texts(texts: pa.Array) -> ComputedColumns:
        return {
            redacted_col: [
                _redacted(*result) for result in _scan_texts(texts, homoglyphs)
            ]
        }

    rows = with_computed_columns(
        docs, sanitize_text(text_col), f"{redacted_col} string", redact_texts
    )
    redacted_text = F.when(F.col(text_col).isNotNull(), F.col(redacted_col))
    return rows.withColumn(text_col, redacted_text).drop(redacted_col)


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield each PII type's leftmost non-overlapping matches, skipping any that fail validation."""
    yield from _find_emails(text)
    for pii_type, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(pii_type, *match.span())


def _scan_texts(
    texts: pa.Array, homoglyphs: Mapping[int, str]
) -> Iterator[tuple[str, list[Span]]]:
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in ("[0-9@]", PREFILTER_PATTERN)
    )
    for text, may_contain_pii, may_be_obfuscated in zip(
        texts.to_pylist(), *prefilter_masks, strict=True
    ):
        spans = list(find_identifiers(text)) if may_contain_pii else []
        if (
            may_be_obfuscated
            and (normalised := NormalisedText.of(text, homoglyphs)).text != text
        ):
            spans = _drop_nested_spans(
                spans + list(_find_obfuscated_identifiers(normalised))
            )
        yield text, sorted(
            spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
        )


def _find_obfuscated_identifiers(normalised: NormalisedText) -> Iterator[Span]:
    for pii_type, start, end, _ in find_identifiers(normalised.text):
        # Require an alphabetic TLD in obfuscated emails to avoid matching prices like "3 @ 4.50".
        if pii_type != "email" or _TLD_PATTERN.search(normalised.text, start, end):
            yield Span(pii_type, *normalised.source_span(start, end), disguised=True)


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    retained_spans = []
    unobfuscated_ends = dict.fromkeys(PII_TYPES, 0)
    for span in sorted(spans, key=lambda span: (span.start, span.disguised)):
        if not span.disguised:
            unobfuscated_ends[span.kind] = span.end
        if not span.disguised or span.end > unobfuscated_ends[span.kind]:
            retained_spans.append(span)
    return retained_spans


def _redacted(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then extend left over the local part to avoid a quadratic scan."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


_NUMERIC_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
