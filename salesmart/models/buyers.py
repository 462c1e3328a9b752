"""Forecast each buyer's repeat purchase probability and spend over a future period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_of
from salesmart.functions.money import cents, from_cents
from salesmart.models.linear import chance, estimate, with_features
from salesmart.operators.rows import total
from salesmart.period import Period
from salesmart.schemas import BUYER_ID, PURCHASED_AT
from salesmart.star.conformed import buyer_orders
from salesmart.workspace import materialize

# Half-life in days of each exponentially decayed order count feature.
_HALF_LIVES = {"recent_orders": 30, "season_orders": 120, "year_orders": 360}
# Prior weight, in orders, for smoothing a buyer's mean order value towards the global mean.
_PRIOR_ORDERS = 5


def forecast_buyer_value(
    orders: DataFrame, items: DataFrame, customers: DataFrame, horizon: Period
) -> DataFrame:
    """Return ``order_probability``, ``expected_spend`` and actuals for each existing buyer.

    The models are trained on the period of equal length immediately before the horizon, using
    recency and frequency at its start to predict whether and how often each buyer ordered in it.
    Expected spend is expected orders times the buyer's smoothed mean order value. Predictions use
    only purchase times and prices before the horizon. Without training data, the probability is 0.5.
    """
    order_values = items.groupBy("order_id").agg(F.sum(cents("price")).alias("cents"))
    purchases = buyer_orders(orders, customers).join(order_values, "order_id", "left")
    purchases = materialize(
        purchases.select(BUYER_ID, day_of(PURCHASED_AT).alias("day"), "cents")
    )
    train_end = horizon.first - timedelta(days=1)
    train_df = _build_buyer_histories(
        purchases, Period(train_end - (horizon.last - horizon.first), train_end)
    )
    buyers = _build_buyer_histories(purchases, horizon)

    ordered_again = F.col("later_orders") > 0
    scored = chance(
        _with_behavior_features(train_df),
        ordered_again,
        _with_behavior_features(buyers),
    ).drop("features")
    extra_orders = F.col("later_orders") - 1
    scored = estimate(
        _with_order_rate_features(train_df.filter(ordered_again)),
        extra_orders,
        _with_order_rate_features(scored),
    )

    global_mean = (
        buyers.agg(F.try_divide(F.sum("cents"), F.sum("orders"))).first()[0] or 0.0
    )
    mean_order_value = (F.col("cents") + _PRIOR_ORDERS * global_mean) / (
        F.col("orders") + _PRIOR_ORDERS
    )
    expected_orders = F.col("chance") * (1 + _clip_at_zero(F.col("estimate")))
    return scored.select(
        BUYER_ID,
        ordered_again.alias("ordered_again"),
        from_cents("later_cents").alias("actual_spend"),
        F.col("chance").alias("order_probability"),
        from_cents(expected_orders * _clip_at_zero(mean_order_value)).alias(
            "expected_spend"
        ),
    )


def _build_buyer_histories(purchases: DataFrame, period: Period) -> DataFrame:
    """Aggregate each existing buyer's purchases before the period and within it (``later_*``)."""
    age_days = _days_before(period.first)
    before_period = age_days > 0
    in_period = F.col("day").between(period.first, period.last)
    decayed_counts = (
        total(F.pow(0.5, age_days / days), before_period).alias(name)
        for name, days in _HALF_LIVES.items()
    )
    histories = purchases.groupBy(BUYER_ID).agg(
        F.count_if(before_period).alias("orders"),
        total("cents", before_period).alias("cents"),
        F.min(F.when(before_period, age_days)).alias("since_last"),
        F.max(age_days).alias("since_first"),
        *decayed_counts,
        F.count_if(in_period).alias("later_orders"),
        total("cents", in_period).alias("later_cents"),
    )
    return materialize(histories.filter(F.col("orders") > 0))


def _with_behavior_features(histories: DataFrame) -> DataFrame:
    log_features = {
        name: F.log1p(name)
        for name in ("orders", "since_last", "since_first", *_HALF_LIVES)
    }
    is_repeat_buyer = (F.col("orders") > 1).cast("int")
    missed_intervals = (
        F.col("since_last") * (F.col("orders") - 1) / F.col("since_first")
    )
    repeat_features = {
        "is_regular": is_repeat_buyer,
        "regular_since_last": is_repeat_buyer * log_features["since_last"],
        "gaps_missed": F.log1p(missed_intervals),
    }
    return with_features(histories, log_features | repeat_features)


def _with_order_rate_features(histories: DataFrame) -> DataFrame:
    return with_features(histories, {name: F.col(name) for name in _HALF_LIVES})


def _days_before(reference_date: date) -> Column:
    return F.datediff(F.lit(reference_date), "day")


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))
