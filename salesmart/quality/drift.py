"""Aggregate checks for distribution drift and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import days_between, month_key, month_start
from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import OrderedGroups
from salesmart.operators.rows import total, union_all
from salesmart.schemas import CATEGORY, MONTH, PURCHASED_AT
from salesmart.star.conformed import (
    dated_orders,
    with_category,
    with_customer,
    with_purchase_time,
)
from salesmart.workspace import materialize

_ORDER_LABELS = ("order_status", "customer_state")
_PAYMENT_LABELS = ("payment_type", "payment_installments")


def value_drift(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Measure distribution drift in five categorical columns between consecutive purchase months.

    ``shifted_share`` is the total variation distance: the share of rows that would have to change
    value to match the previous month's distribution. ``new_share`` is the share of rows whose value
    did not occur in that month. Values are not normalized, so spelling changes in the source show
    up immediately. A month is omitted if the previous calendar month has no data.
    """
    monitored = [
        (
            with_customer(dated_orders(orders), customers, "customer_state"),
            _ORDER_LABELS,
        ),
        (with_purchase_time(payments, orders), _PAYMENT_LABELS),
        (with_category(with_purchase_time(items, orders), products), (CATEGORY,)),
    ]
    unpivoted = union_all(
        df.select(
            PURCHASED_AT, *(F.col(name).cast("string") for name in columns)
        ).unpivot(PURCHASED_AT, columns, "column_name", "value")
        for df, columns in monitored
    )
    group_cols = ["month", "column_name"]
    monthly_values = unpivoted.withColumn("month", month_start(PURCHASED_AT))
    counts = materialize(monthly_values.groupBy(*group_cols, "value").count())
    totals = counts.groupBy(group_cols).agg(F.sum("count").alias("size"))
    shares = skew_join(counts, totals, group_cols).withColumn(
        "now", F.col("count") / F.col("size")
    )
    previous_shares = shares.select(
        F.add_months("month", 1).alias("month"),
        "column_name",
        "value",
        F.col("now").alias("then"),
    )
    comparison = (
        union_all([shares, previous_shares])
        .groupBy(*group_cols, "value")
        .agg(*(total(name).alias(name) for name in ("count", "now", "then")))
    )
    return (
        comparison.groupBy(month_key("month").alias(MONTH), "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum(F.abs(F.col("now") - F.col("then"))) / 2).alias("shifted_share"),
            total("now", F.col("then") == 0).alias("new_share"),
            ((F.max("now") > 0) & (F.max("then") > 0)).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )


def arrival_delays(changes: DataFrame) -> DataFrame:
    """Count change log entries by ``days_late``.

    Lateness is measured against the latest timestamp among earlier log entries. ``covered_share``
    is the cumulative share that a lookback or grace period of that many days would capture.
    """
    entries = changes.select("change_id", "changed_at").distinct()
    days_late = F.greatest(days_between("changed_at", "newest"), F.lit(0)).alias(
        "days_late"
    )
    delays = (
        OrderedGroups.of(entries, [], "change_id")
        .with_greatest_before("newest", F.col("changed_at"))
        .rows.groupBy(days_late)
        .agg(F.count("*").alias("changes"))
    )
    running_totals = (
        OrderedGroups.of(delays, [], "days_late")
        .with_totals(sums=F.col("changes"))
        .rows
    )
    covered_share = (F.col("sums.before") + F.col("changes")) / F.col("sums.all")
    return running_totals.select(
        "days_late", "changes", covered_share.alias("covered_share")
    )
