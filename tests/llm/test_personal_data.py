"""Tests for detecting and redacting plain and obfuscated PII. All identifiers are synthetic."""

import re
from hashlib import sha256

import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.deobfuscation import (
    PREFILTER_PATTERN,
    NormalisedText,
    build_homoglyph_table,
)
from salesmart.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    find_identifiers,
    redact_personal_data,
)
from salesmart.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)example(.)org"),
    ("email", "jane dot doe at mail dot example dot com"),
    ("email", "jane.doe at example.com"),
    ("email", "jane @ example.com"),
    ("email", "jane＠example．com"),
    (
        "email",
        "jane@ex\N{CYRILLIC SMALL LETTER A}mple.c\N{GREEK SMALL LETTER OMICRON}m",
    ),
    ("email", "jane\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.com"),
    ("email", "&#106;ane&#x40;example&period;com"),
    ("email", "jane%40example%2Ecom"),
    ("email", "jane_at_example_dot_com"),
    ("email", "juana arroba example punto com"),
    ("email", "jeanne (arobase) example (point) org"),
    ("email", "johanna ät example Punkt net"),
    ("ip", "eins neun zwei punkt null punkt zwei punkt fünf"),
    ("card", "quatre un un un 1111 1111 un-un-un-un"),
    ("phone", "más uno dos cero dos cinco cinco cinco cero uno cuatro tres"),
    ("phone", "plus un deux zéro deux cinq cinq cinq zéro un six trois"),
    ("phone", "plus one two oh two five five five zero one six six"),
    ("ip", "one nine two dot zero dot two dot one six six"),
    ("ip", "192[.]0[.]2[.]1"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "４１１１ １１１１ １１１１ 𝟏𝟏𝟏𝟏"),
    ("phone", "plus one two oh two five five five zero one four three"),
    ("phone", "+1 202 dash 555 dash ٠١٤٣"),
]
NON_PII_TEXTS = [
    "Meet me at example.com at one, or look at the dot on the map.",
    "One plus two is three, and 3 @ 4.50 is 13.50.",
    "We stay at some point in the stay-at-home.org house, see created_at_time.value.",
    "Un point de vue: écrivez à jane@example.com point final, ou +1 202 555 0143 un jour.",
    "Привет, мир. Version 1.2.3 is out.",
]
HOMOGLYPHS = build_homoglyph_table()
FRAGMENTS = "a|b.c|@|.|-|_| |+|(|1|25|256|007|4111|1111|\n".split("|")
OBFUSCATION_FRAGMENTS = (
    "one|TWO| at | dot |[at]|( . )|plus | dash |а|²|ſ|é|\N{ZERO WIDTH SPACE}".split("|")
)
OBFUSCATION_FRAGMENTS += (
    "un |dos|más |Fünf| punto | arroba |&#64;|%2E|_at_|_dot_".split("|")
)


def is_valid(pii_type, match):
    digits = re.findall("[0-9]", match)[::-1]
    luhn_digits = "".join(
        str(int(digit) << pos % 2) for pos, digit in enumerate(digits)
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_plain_pii_spans(text):
    matches = (
        (pii_type, m)
        for pii_type in PII_TYPES
        for m in re.finditer(PATTERNS[pii_type], text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_linear_search_matches_reference_regexes(text):
    assert [span[:3] for span in find_identifiers(text)] == find_plain_pii_spans(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS + OBFUSCATION_FRAGMENTS), max_size=12).map(
        "".join
    )
)
def test_normalised_characters_map_to_source_spans(text):
    normalised = NormalisedText.of(text, HOMOGLYPHS)
    assert (
        normalised.text == text
        or pc.match_substring_regex([text], PREFILTER_PATTERN)[0].as_py()
    )
    prev_end = 0
    for pos, character in enumerate(normalised.text):
        start, end = normalised.source_span(pos, pos + 1)
        assert prev_end <= start < end <= len(text)
        assert (
            character in "0123456789@.+-"
            or text[start:end].translate(HOMOGLYPHS) == character
        )
        prev_end = end


def test_query_matches_brute_force_with_no_extra_spans_in_plain_text(
    spark, small_tables
):
    expected = []
    for doc_id, text in read_rows(small_tables, "documents", "doc_id", "text"):
        spans = sorted(find_plain_pii_spans(text), key=lambda span: span[1])
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES)
        expected.append(
            (doc_id, *counts, sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    assert to_multiset(personal_data_spans(spark, small_tables)) == to_multiset(
        expected
    )


def test_detects_obfuscated_pii_at_source_offsets(spark):
    texts = [
        f"👩 Ｎine or nine: {identifier}, thanks." for _, identifier in OBFUSCATED_PII
    ] + NON_PII_TEXTS
    rows = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    actual = [
        [
            (pii_type, row.text[start:end])
            for pii_type, start, end, is_obfuscated in row.spans
            if is_obfuscated
        ]
        for row in rows
    ]
    assert actual == [[example] for example in OBFUSCATED_PII] + [[]] * len(
        NON_PII_TEXTS
    )


def test_plain_span_nested_in_obfuscated_span_is_reported_and_redacted_once(spark):
    docs_df = documents(spark, [(1, "jane dot doe@example.com or 192.0.2.1")])
    spans = [("email", 0, 24, True), ("email", 9, 24, False), ("ip", 28, 37, False)]
    assert find_personal_data(docs_df).first().spans == spans
    assert redact_personal_data(docs_df).first() == (1, "<email> or <ip>")


def test_handles_edge_cases_without_catastrophic_backtracking(spark):
    units = (
        "a",
        "9",
        "9 ",
        "@a",
        "+1",
        "one ",
        "a at ",
        "0.",
        "un ",
        "1 point ",
        "-at-",
    )
    pathological_texts = [unit * 200_000 for unit in units]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        *((None, f"{text}; x@y.org") for text in pathological_texts),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "spans", "_redacted")
    result_df = find_personal_data(docs_df)
    for row in result_df.collect():
        expected = (
            [("email", len(row.text) - 7, len(row.text), False)]
            if row.doc_id is None
            else []
        )
        assert row.spans[-1:] == expected
    assert "Exchange" not in get_final_plan(result_df)
    non_pii_df = docs_df.filter("doc_id is not null")
    assert to_multiset(redact_personal_data(non_pii_df)) == to_multiset(non_pii_df)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
