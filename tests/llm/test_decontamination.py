"""Tests for multi-pattern search and benchmark contamination detection."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.decontamination import find_contamination
from salesmart.llm.queries import benchmark_overlap
from salesmart.llm.wu_manber import PatternSet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    ascii_lower,
    prose,
    with_conflicting_columns,
)
from tests.support import get_final_plan, make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_overlap(text, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
        size = min(len(item), 10)
        ngrams = {item[pos : pos + size] for pos in range(len(item) - size + 1) if item}
        for pos in (
            pos for pos in range(len(tokens)) if tokens[pos : pos + size] in ngrams
        ):
            hit_positions.update(range(pos, pos + size))
            matched_ids.add(item_id)
    return (
        len(tokens),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@settings(deadline=None)
@given(
    st.integers(0, 2**32), st.integers(1, 6), st.integers(1, 12), st.integers(0, 300)
)
def test_search_matches_brute_force(seed, pattern_len, alphabet_size, text_len):
    rng = np.random.default_rng(seed)
    text = rng.integers(alphabet_size, size=text_len)
    substrings = [
        text[pos : pos + pattern_len]
        for pos in range(0, text_len - pattern_len + 1, 37)
    ]
    patterns = np.unique(
        [*substrings, *rng.integers(alphabet_size, size=(5, pattern_len))], axis=0
    )
    expected = [
        (pos, pattern_id)
        for pos in range(text_len)
        for pattern_id, pattern in enumerate(patterns.tolist())
        if text[pos : pos + pattern_len].tolist() == pattern
    ]
    assert sorted(zip(*PatternSet.of(patterns).search(text), strict=True)) == expected


def test_query_matches_sql(spark, small_tables):
    assert_query_matches_sql(benchmark_overlap, spark, small_tables)


@pytest.mark.parametrize("block_bytes", [2**22, 300])
def test_edge_cases_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    first, second = prose(rng, 30), prose(rng, 30)
    prefix = " ".join(second.split()[:9])
    continuation = " ".join(second.split()[9:15])
    items = [
        (9, first),
        (10, f"{first} more"),
        (9, first),
        (2, second),
        (2, "Two words"),
    ]
    items += [
        (None, "trailing"),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "la " * 12),
        (7, "École"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 120_000)} {first.upper().replace('É', 'é').replace(' ', ' -_- ')}",
        prefix,
        continuation,
        f"{prefix}\n{continuation} and two, words",
        "la " * 25,
    ]
    rows = [*enumerate(texts), (None, second), (5, texts[5])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "item_ids", "contaminated", "_digest"
    )
    result_df = find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), block_bytes=block_bytes
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        actual = row.n_words, row.hit_words, row.item_ids, row.contaminated
        assert actual == reference_overlap(row.text, items), row.doc_id
    assert ("Exchange" in get_final_plan(result_df)) == (block_bytes == 300)


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "some words")]), make_df(spark, ITEMS_SCHEMA)
    )
    assert result_df.first()[2:] == (2, [], [], False)
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
