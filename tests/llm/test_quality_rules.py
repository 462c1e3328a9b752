"""Tests for text metrics, the n-gram quality model and its calibration."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.chunks import split_words
from salesmart.llm.logistic import fit_platt, sigmoid
from salesmart.llm.measures import compute_text_metrics
from salesmart.llm.quality_rules import NgramModel, apply_quality_rules
from salesmart.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    prose,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, get_final_plan, make_df

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeats = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeats > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_corpus(400)
    edge_case_labels = [(None, 1), (0, None), (1, 7), labels[2], (10_000, 0)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[3], (None, None)]), "label", "id"
    )
    return NgramModel.fit(
        docs,
        make_df(spark, LABELS_SCHEMA, labels[:200] + edge_case_labels),
        max_labelled=150,
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\r", max_size=30), min_size=1, max_size=5))
def test_text_metrics_match_reference(texts):
    metrics = compute_text_metrics(pa.array(texts), split_words(pa.array(texts)))
    assert list(zip(*metrics.values(), strict=True)) == [
        reference_base_metrics(text)[:5] for text in texts
    ]


def test_query_matches_reference_and_labels(spark, small_tables):
    actual = {
        row.doc_id: row for row in quality_verdicts(spark, small_tables).collect()
    }
    doc_rows = read_rows(small_tables, "documents", "doc_id", "text")
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        k: reference_base_metrics(text) for k, text in doc_rows
    }
    assert not any(row.kept and row.base_failed for row in actual.values())
    labels = read_rows(small_tables, "labels", "doc_id", "quality")
    correct = [
        actual[doc_id].kept == label
        for doc_id, label in labels
        if not actual[doc_id].base_failed
    ]
    assert np.mean(correct) > 0.99


def test_held_out_predictions_match_labels(spark, model):
    rows, labels = make_labelled_corpus(400)
    scored_df = apply_quality_rules(documents(spark, rows[200:]), model)
    assert to_multiset(scored_df, "doc_id", "kept") == to_multiset(labels[200:])
    assert "Exchange" not in get_final_plan(scored_df)


def test_edge_cases_and_threshold_boundaries(spark, model):
    distinct = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct[:49],
        distinct,
        distinct + ["a"] * 50,
        distinct + ["a"] * 51,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        prose(random.Random(0), 150_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "probability"
    )
    expected = to_multiset(
        (doc_id, *reference_base_metrics(text)) for doc_id, text in rows
    )
    assert (
        to_multiset(apply_quality_rules(docs, model), "doc_id", *BASE_COLUMNS)
        == expected
    )
    assert [reference_base_metrics(text)[-1] for text in texts[10:14]] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("labels", "kept"), [([], True), ([(1, 1)], True), ([(1, 0)], False)]
)
def test_insufficient_training_labels(spark, labels, kept):
    docs = documents(spark, [(1, prose(random.Random(0), 80))])
    model = NgramModel.fit(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert apply_quality_rules(docs, model).first().kept is kept


def test_empty_table(spark):
    docs = documents(spark, [])
    model = NgramModel.fit(docs, make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)]))
    assert apply_quality_rules(docs, model).collect() == []


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(len(margins)) < sigmoid(3 * margins - 1)).astype(float)
    assert fit_platt(margins, labels) == pytest.approx((3, -1), abs=0.1)
