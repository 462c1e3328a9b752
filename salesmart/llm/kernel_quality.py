"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007), so training needs only the normal equations. These are
accumulated per partition, so every labelled row contributes while the data collected to the driver
has a fixed size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import (
    ComputedColumns,
    iter_chunk_slices,
    to_list_array,
    with_computed_columns,
    split_words,
)
from salesmart.llm.columns import sanitize_text
from salesmart.llm.labels import average_labels_by_id
from salesmart.llm.measures import (
    SYMBOLS,
    count_bytes_by_class,
    flag_duplicates,
    compute_text_metrics,
)
from salesmart.operators.joins import skew_join
from salesmart.workspace import materialize, tidy

# The fraction of a text's bytes in each of these classes is one of its statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    SYMBOLS,
    b"\n",
    bytes(range(128, 256)),
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
_NUM_FOLDS = 4
# Calibration bin width. Ridge scores target 0 or 1 and are clipped to [-1, 2] before binning.
_SCORE_STEP = 2**-10


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Fit a model on all labels and return each row's id, ``ridge_score`` and ``score``.

    Texts are read once, without truncation; null text is treated as empty. Scores depend only on
    the text, so duplicate rows and identical texts get the same score, and rows with a null id are
    also scored. Other columns are ignored. Empty input returns an empty result.
    """
    stats_df = with_statistics(docs.select(id_col, text_col), text_col=text_col)
    stats_df = materialize(stats_df.select(id_col, "statistics"))
    model = KernelModel.fit(stats_df, labels, id_col=id_col, label_col=label_col)
    return model.score(stats_df).drop("statistics")


def with_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add or replace ``statistics``: byte class ratios, repetition ratios and length features."""
    return with_computed_columns(
        docs, sanitize_text(text_col), "statistics array<double>", _compute_statistics
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features approximating a Gaussian kernel, with a trailing bias feature."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, feature_count: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a kernel with the given standard deviation in each dimension."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), feature_count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def of(self, points: pa.Array) -> np.ndarray:
        """Transform each input vector into a row of features."""
        matrix = points.flatten().to_numpy().reshape(-1, len(self.frequencies))
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            matrix @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(matrix))])


@dataclass(frozen=True)
class KernelModel:
    """Kernel ridge model whose ``knots`` define an isotonic map from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        *,
        feature_count: int = 256,
        bandwidth: float = 4.0,
        ridge: float = 0.05,
        seed: int = 0,
        id_col: str = "doc_id",
        label_col: str = "quality",
    ) -> KernelModel:
        """Fit the model on every labelled row in the output of ``with_statistics``.

        ``bandwidth`` is measured in standard deviations of each statistic. The normal equations are
        accumulated per fold to produce out-of-fold scores, and isotonic regression of the labels on
        those scores calibrates the model. Without labels, every score is 0.5.
        """
        rows = stats_df.select(id_col, "statistics").toDF("id", "statistics")
        labelled = skew_join(
            rows, average_labels_by_id(labels, id_col, label_col), "id"
        )
        fold = F.pmod(F.xxhash64("statistics"), _NUM_FOLDS).cast("int").alias("fold")
        with tidy(stats_df.sparkSession):
            labelled = materialize(labelled.select("statistics", "label", fold))
            features = FourierFeatures.draw(
                bandwidth * _compute_stddevs(labelled), feature_count, seed
            )
            fold_sums = _build_normal_equations(labelled, features)
            total_sums = fold_sums.sum(axis=0)
            out_of_fold_weights = np.column_stack(
                [_solve_ridge(total_sums - sums, ridge) for sums in fold_sums]
            )
            knots = fit_isotonic(
                *_compute_out_of_fold_scores(labelled, features, out_of_fold_weights)
            )
        return cls(features, _solve_ridge(total_sums, ridge), knots)

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add or replace ``ridge_score`` and ``score``, the probability that a document is good."""
        features = self.features
        weights = self.weights
        knots = self.knots

        def compute_scores(statistics: pa.Array) -> ComputedColumns:
            ridge_scores = features.of(statistics) @ weights
            return {
                "ridge_score": ridge_scores,
                "score": np.interp(ridge_scores, *knots),
            }

        schema = "ridge_score double, score double"
        return with_computed_columns(
            stats_df, F.col("statistics"), schema, compute_scores
        )


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to ``positives / counts`` by pooling adjacent violators.

    ``scores`` must be sorted in ascending order.
    """
    if not len(scores):
        return np.zeros(1), np.full(1, 0.5)
    blocks: list[np.ndarray] = []
    for block in np.column_stack([positives, counts, np.ones(len(scores))]):
        while blocks and blocks[-1][0] * block[1] >= block[0] * blocks[-1][1]:
            block = block + blocks.pop()
        blocks.append(block)
    positives, counts, block_sizes = np.transpose(blocks)
    return scores, np.repeat(positives / counts, block_sizes.astype(int))


def _compute_statistics(texts: pa.Array) -> ComputedColumns:
    words = split_words(texts)
    metrics = compute_text_metrics(texts, words)
    word_count = np.maximum(words.counts, 1)
    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    ratios = np.column_stack(
        [
            count_bytes_by_class(texts, _BYTE_CLASSES)
            / (pc.binary_length(texts).to_numpy()[:, None] + 1),
            metrics["n_dup_lines"] / (pc.count_substring(texts, "\n").to_numpy() + 1),
            metrics["n_repeat_words"] / word_count,
            words.total(flag_duplicates(words)) / word_count,
            words.total(is_consecutive_repeat) / word_count,
        ]
    )
    lengths = np.column_stack([words.counts, metrics["word_chars"] / word_count])
    statistics = np.column_stack([np.sqrt(ratios), np.log1p(lengths)])
    return {
        "statistics": to_list_array(
            statistics.ravel(), np.full(len(texts), _NUM_STATISTICS)
        )
    }


def _compute_stddevs(labelled: DataFrame) -> np.ndarray:
    """Return the standard deviation of each statistic, bounded away from zero."""
    stddev_exprs = [
        F.stddev_pop(F.col("statistics")[index]) for index in range(_NUM_STATISTICS)
    ]
    return np.hypot(
        [stddev or 0 for stddev in labelled.agg(*stddev_exprs).first()], 0.05
    )


def _build_normal_equations(
    labelled: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""
    dim = len(features.phases) + 1
    shape = (_NUM_FOLDS, dim, dim + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for rows in (
                batch[chunk] for chunk in iter_chunk_slices(batch["statistics"])
            ):
                augmented = np.column_stack(
                    [features.of(rows["statistics"]), rows["label"].to_numpy()]
                )
                for fold in range(_NUM_FOLDS):
                    fold_rows = augmented[rows["fold"].to_numpy() == fold]
                    sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            matrix_rows = to_list_array(
                sums.ravel(), np.full(_NUM_FOLDS * dim, dim + 1)
            )
            yield pa.record_batch(
                {"line": np.arange(len(matrix_rows)), "sums": matrix_rows}
            )

    partial_sums = labelled.mapInArrow(
        aggregate_partition, "line bigint, sums array<double>"
    )
    summed = partial_sums.groupBy("line").agg(Summarizer.sum(array_to_vector("sums")))
    total = np.zeros((_NUM_FOLDS * dim, dim + 1))
    for row_index, sums in summed.collect():
        total[row_index] = sums.toArray()
    return total.reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _compute_out_of_fold_scores(
    labelled: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    """Return the sorted out-of-fold score bins, with the label sum and row count of each bin."""

    def score_with_fold_models(statistics: pa.Array) -> ComputedColumns:
        scores = np.clip(features.of(statistics) @ out_of_fold_weights, -1, 2)
        binned_scores = np.round(scores / _SCORE_STEP) * _SCORE_STEP
        return {
            "scores": to_list_array(
                binned_scores.ravel(), np.full(len(scores), _NUM_FOLDS)
            )
        }

    scored = with_computed_columns(
        labelled, F.col("statistics"), "scores array<double>", score_with_fold_models
    )
    histogram = scored.groupBy(F.get("scores", "fold")).agg(
        F.sum("label"), F.count("*")
    )
    return np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
