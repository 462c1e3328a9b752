"""Cluster review comments into topics using spherical k-means.

Topic centroids are term weights stored in a DataFrame. Every iteration uses all reviews and terms,
regardless of vocabulary size; common terms are down-weighted, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import words
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import total
from salesmart.schemas import COMMENT_COLUMNS
from salesmart.workspace import materialize

_TERMS_PER_TOPIC = 8
# Weights are summed as fixed-point integers so that identical texts get exactly equal sums.
_SCALE = 1_000_000


def discover_topics(
    reviews: DataFrame, topics: int = 8, iterations: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each distinct review containing words to the nearest of at most ``topics`` topics.

    ``topic`` is the 1-based topic ID, ``topic_terms`` lists its most distinctive terms, and
    ``topic_share`` is its share of the review's total similarity to all topics. All three are null
    for a review that has no term in common with any topic.
    """
    commented = reviews.dropna(how="all", subset=COMMENT_COLUMNS).distinct()
    distinct_words = F.sort_array(F.array_distinct(words(*COMMENT_COLUMNS))).alias(
        "words"
    )
    documents = commented.select(
        "review_id", "order_id", "review_score", distinct_words
    )
    documents = documents.filter(F.array_size("words") > 0)
    documents = materialize(
        documents.withColumn("text", F.monotonically_increasing_id())
    )
    term_weights = materialize(_compute_term_weights(documents))

    seed_ids = F.lit(_sample_seed_texts(documents, topics, seed)).cast("array<bigint>")
    assignments = documents.select(
        "text", F.array_position(seed_ids, F.col("text")).cast("int").alias("topic")
    )
    assignments = assignments.filter(F.col("topic") > 0)
    for _ in range(max(iterations, 1)):
        by_word = term_weights.join(assignments, "text").groupBy("word")
        sums = (
            total("weight", F.col("topic") == topic) for topic in range(1, topics + 1)
        )
        centroids = materialize(by_word.agg(F.array(*sums).alias("weights")))
        assignments = _assign_nearest_topics(term_weights, centroids, topics)

    tagged = skew_join(
        documents.join(assignments, "text", "left"),
        _get_distinctive_terms(centroids),
        "topic",
        "left",
    )
    return tagged.drop("text", "words")


def _compute_term_weights(documents: DataFrame) -> DataFrame:
    """Return a length-normalized IDF weight for each ``text`` and ``word``."""
    with_size = documents.withColumn("size", F.array_size("words"))
    tokens = with_size.select("text", "size", F.explode("words").alias("word"))
    weight = F.log1p(documents.count() / F.col("count")) / F.sqrt("size")
    with_doc_freq = skew_join(tokens, tokens.groupBy("word").count(), "word")
    return with_doc_freq.select("text", "word", F.ceil(weight * _SCALE).alias("weight"))


def _sample_seed_texts(documents: DataFrame, num_topics: int, seed: int) -> list[int]:
    """Sample document IDs for the initial centroids, weighted by squared distance (k-means++)."""
    seed_ids, distance = [], F.lit(1.0)
    for draw in range(num_topics):
        uniform = (
            F.pmod(F.xxhash64(F.lit([seed, draw]), "review_id", "words"), 2**32) + 1
        ) / 2**32
        sampling_key = F.struct(-F.log(uniform) / distance**2, F.col("words"))
        sampled = (
            documents.filter(distance > 0)
            .agg(F.min_by(F.struct("text", "words"), sampling_key))
            .first()[0]
        )
        if sampled is None:
            break
        seed_ids.append(sampled.text)
        sampled_words = F.split(F.lit(" ".join(sampled.words)), " ")
        overlap = F.array_size(F.array_intersect("words", sampled_words))
        max_length = F.greatest(F.array_size("words"), F.lit(len(sampled.words)))
        distance = F.least(distance, 1 - overlap / max_length)
    return seed_ids


def _assign_nearest_topics(
    term_weights: DataFrame, centroids: DataFrame, topics: int
) -> DataFrame:
    """Return each document's nearest ``topic`` by cosine and its share of the total similarity."""
    weights = [F.col("weights")[topic] for topic in range(topics)]
    norms = centroids.agg(*(F.sqrt(F.sum(weight**2)) for weight in weights)).first()
    similarities = [
        F.sum(F.ceil(weight / (norm or 1) * F.col("weight")))
        for weight, norm in zip(weights, norms, strict=True)
    ]
    scored = (
        skew_join(term_weights, centroids, "word")
        .groupBy("text")
        .agg(F.array(*similarities).alias("like"))
    )
    max_similarity = F.array_max("like")
    topic = F.array_position("like", max_similarity).cast("int").alias("topic")
    return scored.select(
        "text", topic, (max_similarity / _array_sum("like")).alias("topic_share")
    )


def _get_distinctive_terms(centroids: DataFrame) -> DataFrame:
    """Return the terms with high weight in each ``topic`` and low weight in the others."""
    term_weights = centroids.select(
        "word", _array_sum("weights").alias("all"), F.posexplode("weights")
    )
    term_weights = term_weights.toDF("word", "all", "place", "weight").filter(
        F.col("weight") > 0
    )
    rank_window = Window.partitionBy("place").orderBy(
        -(F.col("weight") ** 2) / F.col("all"), "word"
    )
    ranked = term_weights.withColumn("rank", F.row_number().over(rank_window))
    terms = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"], " "
    )
    top_terms = ranked.filter(F.col("rank") <= _TERMS_PER_TOPIC)
    return top_terms.groupBy((F.col("place") + 1).alias("topic")).agg(
        terms.alias("topic_terms")
    )


def _array_sum(array_col: str) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)
