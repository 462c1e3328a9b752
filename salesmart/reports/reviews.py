"""Review score reports by delivery delay and by words used in comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import days_between
from salesmart.functions.text import words
from salesmart.operators.rows import merge_by_id
from salesmart.schemas import COMMENT_COLUMNS, DELIVERED, ESTIMATED_DELIVERY
from salesmart.star.conformed import LOW_SCORE, last_score, scored_reviews


def scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate each order's latest review score by days from estimated to actual delivery."""
    latest_scores = scored_reviews(reviews).groupBy("order_id").agg(last_score())
    scored = merge_by_id(orders).join(latest_scores, "order_id")
    return scored.groupBy(
        days_between(ESTIMATED_DELIVERY, DELIVERED).alias("days_late")
    ).agg(F.count("*").alias("orders"), *_score_aggregates("last_score"))


def scores_by_word(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Aggregate review scores by word, deduplicating reviews and the words within each review."""
    commented = (
        scored_reviews(reviews).dropna(how="all", subset=COMMENT_COLUMNS).distinct()
    )
    review_words = commented.select(
        "review_score",
        F.explode(F.array_distinct(words(*COMMENT_COLUMNS))).alias("word"),
    )
    return (
        review_words.groupBy("word")
        .agg(F.count("*").alias("reviews"), *_score_aggregates("review_score"))
        .filter(F.col("reviews") >= min_reviews)
    )


def _score_aggregates(score_column: str) -> list[Column]:
    is_low = (F.col(score_column) <= LOW_SCORE).cast("int")
    return [F.avg(score_column).alias("mean_score"), F.avg(is_low).alias("low_share")]
