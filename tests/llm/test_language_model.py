"""Tests for context-tree weighting (against an exact reference) and the unigram model."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.language_model import score_language
from salesmart.llm.queries import language_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def get_bit_contexts(text, depth):
    """Yield (in-byte bit prefix, preceding bytes, bit) for each bit of the text and end marker."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index]


def weighted(seen):
    """Return the CTW probability of (context, bit) pairs. Contexts list the latest byte first."""
    kt_estimate = Fraction(1)
    counts = Counter()
    children = defaultdict(list)
    for context, bit in seen:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_context_tree_score(text, train_texts, depth):
    trees = defaultdict(list)
    for prefix, *observation in (
        entry
        for train_text in train_texts
        for entry in get_bit_contexts(train_text, depth)
    ):
        trees[prefix].append(observation)
    return sum(
        math.log10(weighted([*trees[prefix], observation]) / weighted(trees[prefix]))
        for prefix, *observation in get_bit_contexts(text, depth)
    )


def reference_unigram_scores(rows, is_training):
    tokenized_docs = [
        (doc_id, [*words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        frequencies = np.array([counts[token] for token in tokens])
        score = np.log10((frequencies + 0.5) / (total + 0.5 * (len(counts) + 1))).sum()
        yield doc_id, is_training(doc_id), len(tokens), int(
            (frequencies > 0).sum()
        ), total, float(score)


@pytest.mark.parametrize(("depth", "max_sent"), [(4, 2**19), (2, 0), (6, 12)])
def test_scores_match_reference(spark, depth, max_sent):
    train_texts = ["abab abab abc", "The cat, THE hat", "é", "", None, "abab abab abc"]
    rows = list(enumerate([*train_texts, "the bat", "ZÉ漢", "abab"]))
    docs_df = documents(spark, rows)
    scored_rows = score_language(
        docs_df, F.col("doc_id") < 6, depth=depth, max_sent=max_sent
    ).collect()
    expected = [
        (doc_id, reference_context_tree_score(text, train_texts, depth))
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.score) for row in scored_rows], expected)
    assert_same_rows(
        [row[:6] for row in scored_rows],
        reference_unigram_scores(rows, lambda doc_id: doc_id < 6),
    )


def test_query_matches_brute_force_and_compresses_held_out_text(spark, small_tables):
    rows = read_rows(small_tables, "documents", "doc_id", "text")
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1
    )
    scored_rows = language_scores(spark, small_tables).collect()
    assert_same_rows(
        [(row.doc_id, not row.held_out, *row[2:6]) for row in scored_rows], expected
    )
    assert np.median([row.bits_per_byte for row in scored_rows if row.held_out]) < 3


def test_handles_edge_cases_and_scores_scrambled_text_lower(spark):
    rng = random.Random(0)
    original = prose(rng, 200)
    # Deliberately shuffle the characters so that only their order differs.
    scrambled = "".join(rng.sample(original, len(original)))
    texts = [*EDGE_CASE_TEXTS, prose(rng, 150_000), "w" * 100_000]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (None, "no id"),
        (-1, original),
        (-2, scrambled),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "training", "score", "row", "size"
    )
    scored_rows = score_language(docs_df, F.col("doc_id") >= 0).collect()

    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id >= 0
    )
    assert_same_rows([row[:6] for row in scored_rows], expected)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[0] == scores[1] and scores[-2] < 2 * scores[-1] < 0


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_language(documents(spark, [(1, "naïve")]), F.lit(False)).first()
    assert (row.bits_per_byte, row.base_score, row.train_tokens) == pytest.approx(
        (8, 0, 0)
    )


def test_empty_table(spark):
    assert score_language(documents(spark, [])).collect() == []
