"""Document quality filtering with heuristic rules and a calibrated hashed n-gram classifier."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import (
    ComputedColumns,
    TokenizedTexts,
    to_byte_buffer,
    iter_chunk_slices,
    with_computed_columns,
    split_words,
)
from salesmart.llm.columns import sanitize_text
from salesmart.llm.labels import average_labels_by_id
from salesmart.llm.logistic import SparseMatrix, fit_logistic, fit_platt, sigmoid
from salesmart.llm.measures import compute_text_metrics
from salesmart.operators.joins import skew_join
from salesmart.workspace import materialize, tidy

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
# Word and character n-grams are hashed into separate spaces of 2**BUCKET_BITS features each.
BUCKET_BITS = 17
_NUM_FEATURES = 2 * 2**BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ROWS_PER_SHARD = 1000
_L2_PENALTY = 0.02
_SCORE_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    probability double
"""


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression on hashed word and character n-grams; the intercept is the last weight."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labelled: int = 8000,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> NgramModel:
        """Fit the model on at most ``max_labelled`` labelled documents, sampled by id hash.

        The sample is partitioned into shards that are fitted in parallel, and their weights are
        averaged (Mann et al., "Efficient large-scale distributed training of conditional maximum
        entropy models", 2009). Each shard is also scored using only the other shards' weights, and
        these held-out scores calibrate the result. If an id has several texts, the
        lexicographically smallest is used. Without labels, every text gets probability 0.5; if all
        labels are of one class, every text is predicted as that class.
        """
        ordered_labels = average_labels_by_id(labels, id_col, label_col).orderBy(
            F.xxhash64("id"), "id"
        )
        texts = docs.select(id_col, sanitize_text(text_col)).toDF("id", "text")
        labelled = skew_join(
            texts, F.broadcast(ordered_labels.limit(max_labelled)), "id"
        )
        with tidy(docs.sparkSession):
            sample = materialize(
                labelled.groupBy("id", "label").agg(F.min("text").alias("text"))
            )
            count, positives = sample.agg(
                F.count("*"), F.coalesce(F.sum("label"), F.lit(0))
            ).first()
            if positives in (0, count):
                odds = (positives + 1) / (count - positives + 1)
                return cls(np.append(np.zeros(_NUM_FEATURES), math.log(odds)))
            return cls(
                _fit_calibrated_weights(
                    sample, max(math.ceil(count / _ROWS_PER_SHARD), 4)
                )
            )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: Thresholds = Thresholds(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the text metrics, ``probability``, ``base_failed`` and ``kept``.

    See ``compute_text_metrics`` for the metric columns. ``base_failed`` flags documents with too
    few words or too much repetition. ``kept`` is true if a document passes both rules and its
    predicted probability meets the minimum. Thresholds are inclusive. Null text is treated as empty
    and therefore fails. Each row is evaluated independently on its full text, regardless of length
    or other columns, without a shuffle. Empty input returns an empty result.
    """
    weights = model.weights.astype(np.float32)

    def score_texts(texts: pa.Array) -> ComputedColumns:
        words = split_words(texts)
        probability = sigmoid(_extract_features(texts, words).margins(weights))
        return {**compute_text_metrics(texts, words), "probability": probability}

    scored = with_computed_columns(
        docs, sanitize_text(text_col), _SCORE_SCHEMA, score_texts
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    fails_rules = (F.col("n_words") < thresholds.min_words) | is_repetitive
    passes_model = F.col("probability") >= thresholds.min_probability
    return scored.withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & passes_model}
    )


def _fit_calibrated_weights(sample: DataFrame, shard_count: int) -> np.ndarray:
    # Shard by text hash so that duplicates cannot leak between training and held-out data.
    sharded = sample.withColumn("shard", F.pmod(F.xxhash64("text"), shard_count))
    shards = sharded.repartitionByRange(shard_count, "shard").groupBy("shard")
    weight_rows = shards.applyInArrow(
        _fit_shard, "shard bigint, weights binary"
    ).collect()
    shard_weights = {
        row.shard: np.frombuffer(row.weights, np.float32) for row in weight_rows
    }

    def score_held_out_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        other_weights = [
            weights
            for other_id, weights in shard_weights.items()
            if other_id != shard_id
        ]
        margins = _extract_shard_features(shard).margins(
            np.mean(other_weights or [shard_weights[shard_id]], axis=0)
        )
        return pa.table({"margin": margins.astype(float), "label": shard["label"]})

    scored = shards.applyInArrow(
        score_held_out_shard, "margin double, label double"
    ).toArrow()
    slope, intercept = fit_platt(
        scored["margin"].to_numpy(), scored["label"].to_numpy()
    )
    calibrated_weights = slope * np.mean(
        list(shard_weights.values()), axis=0, dtype=float
    )
    calibrated_weights[-1] += intercept
    return calibrated_weights


def _fit_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    weights = fit_logistic(
        _extract_shard_features(shard), shard["label"].to_numpy(), _L2_PENALTY
    )
    return pa.table(
        {"shard": shard["shard"][:1], "weights": [np.float32(weights).tobytes()]}
    )


def _extract_shard_features(shard: pa.Table) -> SparseMatrix:
    texts = shard["text"].cast(pa.large_string()).combine_chunks()
    parts = []
    for chunk in iter_chunk_slices(texts):
        features = _extract_features(texts[chunk], split_words(texts[chunk]))
        parts.append((features.rows + chunk.start, features.columns, features.values))
    return SparseMatrix(
        *map(np.concatenate, zip(*parts, strict=True)), (len(texts), _NUM_FEATURES)
    )


def _extract_features(texts: pa.Array, words: TokenizedTexts) -> SparseMatrix:
    """Build the hashed word and character n-gram features for each text.

    Each value is the square root of a bucket's relative frequency among the text's word n-grams or
    character n-grams. A word that repeats the previous one is replaced with a sentinel hash, so
    consecutive repetition maps to the same feature regardless of the word.
    """
    vocabulary = words.distinct.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.uint32)[
        words.codes
    ]
    word_hashes[1:][(np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)] = ord(
        '"'
    )
    code_points = np.frombuffer(
        to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )

    parts = []
    for symbols, counts, orders in (
        (word_hashes, words.counts, WORD_ORDERS),
        (code_points, pc.utf8_length(texts).to_numpy(), CHARACTER_ORDERS),
    ):
        packed_keys, ngram_counts = np.unique(
            _hash_ngrams(symbols, counts, orders), return_counts=True
        )
        rows, buckets = np.divmod(packed_keys.astype(np.int64), 2**BUCKET_BITS)
        frequencies = ngram_counts / np.bincount(rows, ngram_counts)[rows]
        parts.append(
            (rows, buckets + len(parts) * 2**BUCKET_BITS, np.sqrt(frequencies))
        )
    return SparseMatrix(
        *map(np.concatenate, zip(*parts, strict=True)), (len(texts), _NUM_FEATURES)
    )


def _hash_ngrams(
    symbols: np.ndarray, counts: np.ndarray, orders: tuple[int, ...]
) -> np.ndarray:
    """Return a key per n-gram in a chunk, packing its text index (high bits) and bucket (low bits)."""
    text_prefixes = np.repeat(
        np.arange(len(counts), dtype=np.uint32) << BUCKET_BITS, counts
    )
    hashes = np.ones(len(symbols) + 1, np.uint32)
    packed_keys = []
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] + symbols[order - 1 :]) * _HASH_MULTIPLIER
        if order in orders:
            start_prefixes = text_prefixes[: len(hashes)]
            end_prefixes = text_prefixes[order - 1 :]
            packed_keys.append(
                (start_prefixes | hashes >> (32 - BUCKET_BITS))[
                    start_prefixes == end_prefixes
                ]
            )
    return np.concatenate(packed_keys)
