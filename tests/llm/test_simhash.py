"""Tests for SimHash fingerprints, near-duplicate pair search and grouping."""

import random
from itertools import combinations

import pytest
import xxhash

from salesmart.llm.queries import simhash_groups
from salesmart.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, make_df


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = (
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    )
    return int("0" + "".join(bits), 2)


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = {value: {value} for _, value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            value,
            min((k for k, v in with_ids if v in components[value]), default=None),
        )
        for doc_id, value in fingerprints
    ]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    long_text = prose(rng, 40_000)
    near_duplicates = [
        long_text,
        long_text.upper().replace("É", "é"),
        f"{long_text} more",
        "Alone.",
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *near_duplicates], start=10))
    return [
        *rows,
        rows[5],
        (5, "One id"),
        (5, "two texts"),
        (None, "Alone."),
        (None, "No id"),
    ]


def test_query_matches_reference(spark, small_tables):
    expected = expected_groups(read_rows(small_tables, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]
    assert to_multiset(simhash_groups(spark, small_tables)) == to_multiset(expected_hex)


def test_edge_cases_match_reference(spark, odd_rows):
    docs = with_conflicting_columns(
        documents(spark, odd_rows), "fingerprint", "component", "document"
    )
    expected = [
        (doc_id, signed(value), group)
        for doc_id, value, group in expected_groups(odd_rows)
    ]
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs = with_conflicting_columns(documents(spark, odd_rows), "_document", "repeated")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [5, 5, 10, 14, 15, 16, 17, 18, 19, 20, 23, None]
    assert to_multiset(deduplicated_df, "doc_id", "_document") == to_multiset(
        (doc_id, "_document") for doc_id in ids
    )


@pytest.mark.parametrize(
    ("distance", "segments", "crowd"),
    [
        (2, 2, None),
        (2, 2, 5),
        (0, 2, None),
        (1, 1, None),
        (3, 2, None),
        (5, 3, None),
        (2, 5, 40),
    ],
)
def test_finds_all_near_duplicate_pairs_in_dense_clusters(
    spark, distance, segments, crowd
):
    rng = random.Random(distance)
    values = {0, 2**64 - 1, 2**63, 1}
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        flip_masks = [1 << bit for bit in [0, 31, 32, 63, *rng.sample(range(64), 10)]]
        values |= {centre ^ sum({*rng.choices(flip_masks, k=n % 5)}) for n in range(80)}
    df = make_df(spark, "value bigint", [(signed(value),) for value in values])
    actual = find_near_duplicate_pairs(
        df, distance, segments=segments, crowd=crowd
    ).collect()
    expected = (
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance
    )
    assert set(map(frozenset, actual)) == {
        frozenset(map(signed, pair)) for pair in expected
    }


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
