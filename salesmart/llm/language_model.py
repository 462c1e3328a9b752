"""Score documents by their likelihood under language models trained on the same corpus."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import TokenizedTexts, counts_to_offsets, split_words
from salesmart.llm.columns import sanitize_text
from salesmart.llm.context_tree import (
    MAX_DEPTH,
    SUBTREE_DEPTH,
    compute_ngram_probabilities,
    extract_byte_ngrams,
)
from salesmart.llm.units import UnitValues, count_units, sum_unit_values
from salesmart.operators.rows import total
from salesmart.workspace import run_concurrently, materialize

# End-of-text token; it cannot collide with any word.
_END_TOKEN = "\n"


def score_language(
    docs: DataFrame,
    training: Column | None = None,
    *,
    depth: int = 4,
    max_sent: int = 2**19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every row with a byte-level model and a word unigram model.

    Both models are trained on the rows matching ``training`` (all rows by default). ASCII letters
    are lowercased. In addition to the id and ``training``, the output contains:

    - ``score``: log10 probability of the bytes and end-of-text marker, using context-tree weighting
      with contexts of up to ``depth`` bytes; ``bits_per_byte`` counts that marker as one byte;
    - ``base_score``: log10 probability of the words and end-of-text token, using unigram counts
      with add-0.5 smoothing;
    - ``n_tokens``: the number of those tokens; ``n_known``: how many of them were seen in training;
    - ``train_tokens``: the total number of training tokens.

    Training texts are not truncated and the models are not updated during scoring, so identical
    texts get the same score. Null text is treated as empty and a null ``training`` as false.
    Duplicate rows are each counted and scored. Without training rows, every byte costs eight bits.
    Other columns are ignored. Empty input returns an empty result. ``max_sent`` limits how many
    entries of each model a task holds in memory and does not affect the scores.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes")
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = docs.select(id_col, is_training, sanitize_text(text_col)).toDF(
        "id", "training", "text"
    )

    def extract_ngrams(chunk: pa.Array) -> TokenizedTexts:
        return extract_byte_ngrams(pc.ascii_lower(chunk), depth)

    def build_byte_model() -> DataFrame:
        counts = materialize(count_units(texts, extract_ngrams, "bigint"))
        return materialize(compute_ngram_probabilities(counts, depth))

    def count_words() -> DataFrame:
        return materialize(count_units(texts, _tokenize, "string"))

    results = run_concurrently(
        docs.sparkSession, lambda build: build(), [build_byte_model, count_words]
    )
    train_count = F.col("trained")
    train_tokens, vocab_size = (
        results[count_words]
        .agg(total(train_count), F.count_if(train_count > 0))
        .first()
    )
    word_model = results[count_words].select(
        "unit",
        "uses",
        F.lit(1.0).alias("n_tokens"),
        (train_count > 0).cast("double").alias("n_known"),
        F.log10((train_count + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))).alias(
            "base_score"
        ),
    )

    models = [
        UnitValues(extract_ngrams, results[build_byte_model]),
        UnitValues(_tokenize, word_model),
    ]
    scored = sum_unit_values(
        texts.withColumn("size", F.octet_length("text")), models, max_sent
    )
    return scored.select(
        F.col("id").alias(id_col),
        "training",
        F.col("n_tokens").cast("bigint"),
        F.col("n_known").cast("bigint"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") / math.log10(2) / (F.col("size") + 1)).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    end_offsets = counts_to_offsets(words.counts)[1:]
    vocabulary = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, end_offsets, len(words.distinct))
    text_indices = np.insert(words.owners, end_offsets, np.arange(len(texts)))
    return TokenizedTexts(vocabulary, codes, text_indices, words.counts + 1)
