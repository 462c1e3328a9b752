"""Deobfuscate addresses and numbers while tracking character offsets into the source text.

The text passes through a cascade of transducers. The first maps homoglyphs one to one. Each of the
others replaces the matches of a pattern and records its edits, so that an output span can be mapped
back to its input span.
"""

from __future__ import annotations

import string
import unicodedata
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import regex

# Cyrillic, Greek and punctuation homoglyphs, aligned with the ASCII characters they resemble.
_HOMOGLYPHS = (
    "асԁеһіјӏорԛѕԝху АВСЕНІЈКМОРЅТХУ αικνορυ ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ ‐‑‒–−。",
    "acdehijlopqswxy ABCEHIJKMOPSTXY aikvopu ABEZHIKMNOPTYX -----.",
)
# English words for digits.
_DIGIT_NAMES = "zero one two three four five six seven eight nine".split()
_DIGITS = {name: str(digit) for digit, name in enumerate(_DIGIT_NAMES)} | {"oh": "0"}
# Spanish, French and German words for digits, "@" and ".".
_FOREIGN_DIGIT_NAMES = (
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
_FOREIGN_AT = "(?:arroba|arobase|ät)"
_FOREIGN_DOT = "(?:punto|point|punkt)"
_FOREIGN_DIGITS = {
    name: str(digit)
    for names in _FOREIGN_DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# HTML character references and URL percent-encodings for characters used in identifiers.
_ESCAPES = {
    **{f"&#{ord(c)};": c for c in f"{string.ascii_letters}{string.digits}@.+-_"},
    **{f"&#x{ord(c):x};": c for c in f"{string.ascii_letters}{string.digits}@.+-_"},
    **{
        "&commat;": "@",
        "&period;": ".",
        "&plus;": "+",
        "%40": "@",
        "%2e": ".",
        "%2b": "+",
    },
}

_DIGIT = "|".join(_DIGITS)
_FOREIGN_DIGIT = f"(?:{'|'.join(_FOREIGN_DIGITS)})"
# Words such as "un" and "null" are ambiguous, so they only count as digits next to another digit word.
_NEXT_FOREIGN_DIGIT = rf"(?:[ -]| {_FOREIGN_DOT} ){_FOREIGN_DIGIT}\b"
_FOREIGN_PAIR = rf"\b{_FOREIGN_DIGIT}{_NEXT_FOREIGN_DIGIT}"
_ESCAPE = f"({'|'.join(_ESCAPES)})"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_DOT = rf"(?: ?{_OPEN}(?:dot|{_FOREIGN_DOT}|\.){_CLOSE} ?| dot |_dot_|-dot-)"
_SPELLED_OUT_AT = rf" ?{_OPEN}{_FOREIGN_AT}{_CLOSE} ?| {_FOREIGN_AT} "
_DOMAIN_PART = "[a-z0-9.-]{1,255}"
# A bare "at" is ordinary English unless it follows a username-like token or precedes an obfuscated dot.
_BARE_AT = (
    rf" at (?={_DOMAIN_PART}{_DOT})(?!(?:a|the|this|that) dot )"
    rf"| at (?={_DOMAIN_PART}\.[a-z])(?<=(?:\w[._+]\w{{1,64}}|[a-z][0-9]{{1,8}}) at )"
)


class Edit(NamedTuple):
    """The span of one replacement in a transducer's output and input."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with ``output``, a string or a mapping keyed by group 1.

    Matching is case-insensitive. Any text that matches ``pattern`` also matches the ``clue``
    prefilter, which has no lookarounds so that an automaton can rule out most texts in one pass.
    """

    pattern: str
    output: str | Mapping[str, str]
    clue: str

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its edits, ordered by position."""
        parts, edits, input_pos, output_pos = [], [], 0, 0
        for match in regex.finditer(self.pattern, text, regex.ASCII | regex.IGNORECASE):
            replacement = (
                self.output
                if isinstance(self.output, str)
                else self.output[match[1].lower()]
            )
            start = output_pos + match.start() - input_pos
            parts += [text[input_pos : match.start()], replacement]
            input_pos = match.end()
            output_pos = start + len(replacement)
            edits.append(Edit(start, output_pos, *match.span()))
        return "".join([*parts, text[input_pos:]]), edits


_INVISIBLE = (
    "[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}]+"
)
TRANSDUCERS = (
    Transducer(_INVISIBLE, "", _INVISIBLE),
    Transducer(_ESCAPE, _ESCAPES, _ESCAPE),
    Transducer(rf"\bmás (?={_FOREIGN_PAIR})", "+", _FOREIGN_PAIR),
    Transducer(
        rf"\b({_DIGIT}|{_FOREIGN_DIGIT}(?:(?={_NEXT_FOREIGN_DIGIT})|(?<={_FOREIGN_PAIR})))\b"
        rf"(?:[ -](?=(?:{_DIGIT})\b|{_FOREIGN_DIGIT}(?<={_FOREIGN_PAIR})))?",
        _DIGITS | _FOREIGN_DIGITS,
        rf"\b(?:{_DIGIT})\b|{_FOREIGN_PAIR}",
    ),
    Transducer(r"\bplus ?(?=[0-9])", "+", r"\bplus"),
    Transducer(r" dash (?=[0-9])(?<=[0-9] dash )", "-", " dash "),
    Transducer(
        rf" ?{_OPEN}(?:at|@){_CLOSE} ?| @ |{_BARE_AT}",
        "@",
        rf"(?:at|@){_CLOSE}| @ | at [a-z0-9.-]+\.[a-z]",
    ),
    Transducer(rf"[_-]at[_-](?={_DOMAIN_PART}{_DOT})", "@", _DOT),
    Transducer(_SPELLED_OUT_AT, "@", _SPELLED_OUT_AT),
    Transducer(_DOT, ".", _DOT),
    # "Point" is also an ordinary word, so only replace it between digits or in a dotless domain.
    Transducer(
        rf" {_FOREIGN_DOT} (?:(?=[0-9])(?<=[0-9] \w+ )|(?<=@[a-z0-9-]{{1,63}} \w+ ))",
        ".",
        f" {_FOREIGN_DOT} ",
    ),
)
# The cascade can only change texts that match this pattern. The non-ASCII range covers Latin letters.
PREFILTER_PATTERN = "(?i)" + "|".join(
    [r"(?-i:[^\x00-\x7f\xc0-\x{17e}])", *(t.clue for t in TRANSDUCERS)]
)


def build_homoglyph_table() -> dict[int, str]:
    """Build a translation table from non-ASCII digits, compatibility forms and homoglyphs to ASCII."""
    table = {}
    for code_point in range(128, 0x20000):
        character = chr(code_point)
        replacement = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(replacement) == 1 and replacement.isascii():
            table[code_point] = replacement
    return table | {
        ord(homoglyph): replacement
        for homoglyph, replacement in zip(*_HOMOGLYPHS, strict=True)
    }


@dataclass(frozen=True)
class NormalisedText:
    """Deobfuscated ``text`` and the edits made by each transducer, in order of application."""

    text: str
    layers: list[list[Edit]]

    @classmethod
    def of(cls, source: str, homoglyphs: Mapping[int, str]) -> NormalisedText:
        """Replace homoglyphs in ``source``, then apply each transducer in order."""
        text, layers = source.translate(homoglyphs), []
        for transducer in TRANSDUCERS:
            text, edits = transducer.apply(text)
            layers.append(edits)
        return cls(text, layers)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` to the smallest source span that produced all of it."""
        for edits in reversed(self.layers):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the transducer input span that produced the output character at ``position``."""
    insertion_idx = bisect_right(edits, position, key=lambda edit: edit.start)
    if insertion_idx:
        edit = edits[insertion_idx - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
