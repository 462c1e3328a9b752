"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.bpe import SPLIT_PATTERN, Tokenizer
from salesmart.llm.merges import MAX_WIDTH, PairTable, merge_pieces
from salesmart.llm.queries import token_round_trips
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, make_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def library(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    return tiktoken.Encoding(
        "50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_merge(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:], strict=False)]
        candidates = [
            (ranks[token], pos) for pos, token in enumerate(pairs) if token in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [pairs[pos]]


@settings(deadline=None, max_examples=25)
@given(st.integers())
def test_merges_match_reference_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: 256 + n for n, token in enumerate(rng.sample(tokens, 40))
    }
    sizes = [*range(1, 20), 32, 33, MAX_WIDTH, MAX_WIDTH + 1]
    pieces = [bytes(rng.choices(b"aab", k=size)) for size in sizes]
    ids = np.array(list(b"".join(pieces)), np.int32)
    merged, counts = merge_pieces(ids, np.array(sizes), PairTable.of(ranks))
    expected = [reference_bpe_merge(piece, ranks) for piece in pieces]
    assert (merged.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_query_matches_tiktoken(spark, small_tables, library):
    expected = []
    for doc_id, text in read_rows(small_tables, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(token_round_trips(spark, small_tables)) == to_multiset(expected)


def test_edge_cases_match_tiktoken_and_round_trip(spark, tokenizer, library):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's they're I'M   <|endoftext|>  12345 ½ \n\n x  ",
        "".join(
            f"a{chr(codepoint)}1 {chr(codepoint)}{chr(codepoint)} ."
            for codepoint in range(0x3100)
        ),
        prose(rng, 150_000),
        prose(rng, 4000).replace(" ", "").replace(".", "") + "=" * 5000 + " " * 3000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5])]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    decoded_df = tokenizer.decode(tokenizer.encode(docs_df))
    actual = decoded_df.collect()
    assert len(actual) == len(rows) and "Exchange" not in get_final_plan(decoded_df)
    for row in actual:
        assert row.token_ids == library.encode_ordinary(row.text or ""), row.doc_id
        assert row.decoded == (row.text or "").encode(), row.doc_id


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [97, 300], [97, 299], [None], [-1], [301], [255]]
    tokens_df = make_df(spark, "number int, token_ids array<int>", enumerate(id_lists))
    decoded = sorted(
        Tokenizer.of(BYTE_RANKS | {b"xyz": 300}).decode(tokens_df).collect()
    )
    assert [row.decoded for row in decoded] == [
        None,
        b"",
        b"axyz",
        *[None] * 4,
        b"\xff",
    ]


def test_in_vocabulary_piece_is_encoded_without_merges(spark):
    encoded_df = Tokenizer.of(BYTE_RANKS | {b"xyz": 300}).encode(
        documents(spark, [(1, "xyz,xyzx")])
    )
    assert encoded_df.first().token_ids == [300, *b",xyzx"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="lacks"):
        Tokenizer.of({b"a": 0})


def test_empty_table(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []
