"""Tests for random Fourier features, isotonic calibration, and accuracy on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.kernel_quality import FourierFeatures, fit_isotonic, score_quality
from salesmart.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_multiset, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1).of(
        pa.array(points.tolist())
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 2)).max() < 0.03


def test_isotonic_fit_matches_minimax_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 25)
    positives = rng.binomial(counts, np.linspace(0, 1, 25))

    def get_min_positive_rate(start, i):
        return min(
            positives[start:end].sum() / counts[start:end].sum()
            for end in range(i + 1, 26)
        )

    expected = [
        max(get_min_positive_rate(start, i) for start in range(i + 1))
        for i in range(25)
    ]
    assert fit_isotonic(np.arange(25), positives, counts)[1] == pytest.approx(expected)


def test_query_predicts_held_out_labels(spark, small_tables):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, small_tables).collect()
    }
    assert to_multiset((doc_id,) for doc_id in rows_by_id) == to_multiset(
        read_rows(small_tables, "documents", "doc_id")
    )
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    labels = read_rows(small_tables, "labels", "doc_id", "quality")
    is_correct = [
        rows_by_id[doc_id].predicted == label
        for doc_id, label in labels
        if rows_by_id[doc_id].held_out
    ]
    assert np.mean(is_correct) > 0.96


def test_edge_case_scores_depend_only_on_text(spark):
    rows, labels = make_labelled_corpus(300)
    edge_texts = [*EDGE_CASE_TEXTS, prose(random.Random(0), 150_000)]
    edge_rows = [*enumerate(edge_texts, 1000), rows[0], (None, rows[1][1])]
    docs_df = with_conflicting_columns(
        documents(spark, rows + edge_rows), "score", "statistics", "label"
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [*labels[:150], labels[0], (None, 1), (1000, None)]
    )

    scored_rows = score_quality(docs_df, labels_df).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (scores[None], scores[1000]) == pytest.approx((scores[1], scores[1001]))
    assert all(round(scores[doc_id]) == label for doc_id, label in labels[150:])
    repartitioned_df = score_quality(docs_df.repartition(3), labels_df)
    assert_same_rows(
        (row[:2] for row in repartitioned_df.collect()),
        (row[:2] for row in scored_rows),
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, "some text"), (2, None), (3, "other text")])
    scored_df = score_quality(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert {row.score for row in scored_df.collect()} == {score}


def test_empty_table(spark):
    assert (
        score_quality(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )
