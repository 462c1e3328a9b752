"""Data quality checks on the orders table: timestamp consistency and daily volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_of
from salesmart.functions.text import label
from salesmart.operators.rows import build_date_spine
from salesmart.schemas import (
    APPROVED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SHIPPED_AT,
)


def timeline_violations(orders: DataFrame) -> DataFrame:
    """Count violating rows per order and timestamp rule. Nulls pass the ordering rules."""
    rules = {
        "no_purchase_time": F.col(PURCHASED_AT).isNull(),
        "approved_too_early": F.col(APPROVED_AT) < F.col(PURCHASED_AT),
        "shipped_too_early": F.col(SHIPPED_AT) < F.greatest(PURCHASED_AT, APPROVED_AT),
        "delivered_too_early": F.col(DELIVERED)
        < F.greatest(PURCHASED_AT, APPROVED_AT, SHIPPED_AT),
        "promise_too_early": day_of(ESTIMATED_DELIVERY) < day_of(PURCHASED_AT),
        "delivered_without_time": (label("order_status") == "delivered")
        & F.isnull(DELIVERED),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        orders.select("order_id", F.explode(violations).alias("rule_name"))
        .dropna(subset="rule_name")
        .groupBy("order_id", "rule_name")
        .agg(F.count("*").alias("row_count"))
    )


def daily_volumes(
    orders: DataFrame, lookback_days: int = 28, tolerance: float = 2.0
) -> DataFrame:
    """Compare each day's order row count to the median of preceding days and assign a ``verdict``.

    A day is low or high if it deviates by more than a factor of ``tolerance``. Unlike the mean, the
    median is robust to a promotion day or an outage in the lookback window.
    """
    daily_counts = orders.groupBy(day_of(PURCHASED_AT).alias("run_date")).agg(
        F.count("*").alias("order_rows")
    )
    days = (
        build_date_spine(daily_counts, "run_date")
        .join(daily_counts, "run_date", "left")
        .fillna(0)
    )
    lagged = days.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
    )
    current_count = F.when(F.col("age") == 0, F.col("order_rows"))
    prior_count = F.when(F.col("age") > 0, F.col("order_rows"))
    volumes = (
        lagged.groupBy(F.date_add("run_date", "age").alias("run_date"))
        .agg(
            F.max(current_count).alias("order_rows"),
            F.when(F.count(prior_count) == lookback_days, F.median(prior_count)).alias(
                "usual_rows"
            ),
        )
        .dropna(subset="order_rows")
    )
    row_count = F.col("order_rows")
    baseline = F.col("usual_rows")
    verdict = (
        F.when(row_count == 0, "empty")
        .when(baseline.isNull(), "unknown")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("normal")
    )
    return volumes.withColumn("verdict", verdict)
