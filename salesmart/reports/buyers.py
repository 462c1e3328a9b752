"""Buyer behaviour reports. A buyer is a ``customer_unique_id``, across all of their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_of, month_key, month_start
from salesmart.functions.money import cents, from_cents
from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import OrderedGroups
from salesmart.operators.rows import global_aggregate
from salesmart.schemas import BUYER_ID, PURCHASED_AT
from salesmart.star.conformed import buyer_orders
from salesmart.workspace import materialize


def rfm_scores(
    orders: DataFrame, items: DataFrame, customers: DataFrame, num_buckets: int = 5
) -> DataFrame:
    """Score each buyer on recency, frequency and spend, by the share of buyers ranked below them.

    Ties get the same score. The ranking runs over distinct values rather than individual buyers.
    """
    order_totals = items.groupBy("order_id").agg(F.sum(cents("price")).alias("cents"))
    buyers = materialize(
        buyer_orders(orders, customers)
        .join(order_totals, "order_id", "left")
        .groupBy(BUYER_ID)
        .agg(
            F.unix_date(day_of(F.max(PURCHASED_AT))).cast("bigint").alias("last_day"),
            F.count("*").alias("orders"),
            F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"),
        )
    )
    score_names = {
        "last_day": "recency_score",
        "orders": "frequency_score",
        "cents": "spend_score",
    }
    histogram = buyers.unpivot([], list(score_names), "measure", "value").groupBy(
        "measure", "value"
    )
    ranked = OrderedGroups.of(histogram.count(), "measure", "value")
    score = F.expr(f"int(1 + {num_buckets} * buyers.before div buyers.all)").alias(
        "score"
    )
    value_scores = ranked.with_totals(buyers=F.col("count")).rows.select(
        "measure", "value", score
    )
    value_scores = materialize(value_scores)

    scored = buyers
    for measure, score_name in score_names.items():
        lookup = value_scores.filter(F.col("measure") == measure).select(
            "value", "score"
        )
        scored = skew_join(scored, lookup.toDF(measure, score_name), measure)
    return scored.select(
        BUYER_ID,
        (global_aggregate(buyers, F.max("last_day")) - F.col("last_day"))
        .cast("int")
        .alias("recency_days"),
        "orders",
        from_cents("cents").alias("spend"),
        *score_names.values(),
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort of buyers, grouped by first purchase month.

    Each buyer's active months are collected into a set, whose size is bounded by the date range.
    """
    active_months = (
        buyer_orders(orders, customers)
        .groupBy(BUYER_ID)
        .agg(F.collect_set(month_start(PURCHASED_AT)).alias("months"))
    )
    activity = materialize(
        active_months.select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_buyers"))
    )
    month_range = F.sequence(
        "cohort", "last_month", F.make_ym_interval(months=F.lit(1))
    )
    cohort_spine = (
        activity.filter(F.col("cohort") == F.col("month"))
        .withColumn("last_month", global_aggregate(activity, F.max("month")))
        .select(
            "cohort",
            F.col("active_buyers").alias("cohort_size"),
            F.posexplode(month_range).alias("months_later", "month"),
        )
    )
    active_buyers = F.coalesce("active_buyers", F.lit(0))
    return cohort_spine.join(activity, ["cohort", "month"], "left").select(
        month_key("cohort").alias("cohort_month"),
        "months_later",
        "cohort_size",
        active_buyers.alias("active_buyers"),
        (active_buyers / F.col("cohort_size")).alias("retention"),
    )
