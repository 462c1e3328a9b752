"""Sentiment classification of review comments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import wall_clock
from salesmart.functions.text import words
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import global_aggregate
from salesmart.schemas import COMMENT_COLUMNS
from salesmart.star.conformed import LOW_SCORE
from salesmart.workspace import materialize

_NON_NEUTRAL_SCORES = (1, 2, 4, 5)
# Prior weight, in reviews, for smoothing a word's negative rate towards the global rate.
_PRIOR_REVIEWS = 5
# Log-odds are summed as fixed-point integers so that identical texts get exactly equal sums.
_SCALE = 1_000_000


def predict_sentiment(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each commented review on or after the cutoff is negative.

    Uses naive Bayes: each distinct word shifts the log-odds according to its negative rate in
    earlier reviews relative to the prior. The model is a table of word counts, so it trains in one
    pass and scales to any vocabulary size. Reviews with a neutral score are excluded.
    """
    created_at = F.col("review_creation_date")
    eligible_reviews = reviews.filter(
        created_at.isNotNull()
        & F.col("review_score").isin(*_NON_NEUTRAL_SCORES)
        & F.col("review_comment_message").rlike(r"\p{L}")
    )
    documents = eligible_reviews.distinct().select(
        F.monotonically_increasing_id().alias("text_id"),
        "review_id",
        "order_id",
        (F.col("review_score") <= LOW_SCORE).alias("is_negative"),
        (created_at < wall_clock(cutoff)).alias("is_example"),
        F.array_distinct(words(*COMMENT_COLUMNS)).alias("words"),
    )
    documents = materialize(documents)
    train_df = documents.filter("is_example")
    scoring_df = documents.filter(~F.col("is_example"))

    negative_count = F.count_if("is_negative")
    review_count = F.count("*")
    prior = global_aggregate(train_df, (negative_count + 1) / (review_count + 2))
    negative_rate = (F.col("negative") + _PRIOR_REVIEWS * F.col("usual")) / (
        F.col("seen") + _PRIOR_REVIEWS
    )
    log_odds_ratio = (
        (_log_odds(negative_rate) - _log_odds(F.col("usual"))) * _SCALE
    ).cast("bigint")
    lexicon = (
        train_df.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(negative_count.alias("negative"), review_count.alias("seen"))
        .withColumn("usual", prior)
        .select("word", log_odds_ratio.alias("evidence"))
    )

    tokens = scoring_df.withColumn("word", F.explode_outer("words"))
    log_odds = _log_odds(F.col("usual")) + F.coalesce("evidence", F.lit(0)) / _SCALE
    probability = (1 / (1 + F.exp(-log_odds))).alias("negative_probability")
    return (
        skew_join(tokens, lexicon, "word", "left")
        .groupBy("text_id", "review_id", "order_id", "is_negative")
        .agg(F.sum("evidence").alias("evidence"))
        .withColumn("usual", prior)
        .select("review_id", "order_id", "is_negative", probability)
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
