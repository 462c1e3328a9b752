"""Payment reports: payment mix, allocation to sellers and installment schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key, month_start
from salesmart.functions.money import cents, from_cents
from salesmart.functions.text import label
from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import OrderedGroups
from salesmart.schemas import MONTH, PURCHASED_AT
from salesmart.star.conformed import with_purchase_time

MAX_INSTALLMENTS = 24


def plausible_installments() -> Column:
    """Return the installment count, or null if it is not between 1 and ``MAX_INSTALLMENTS``."""
    installments = F.col("payment_installments")
    return F.when(installments.between(1, MAX_INSTALLMENTS), installments)


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments, including reversals, by purchase month and type, with monthly shares."""
    totals = (
        with_purchase_time(payments, orders)
        .groupBy(
            month_key(PURCHASED_AT).alias(MONTH),
            label("payment_type").alias("payment_type"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(cents("payment_value")).alias("cents"),
            F.avg(plausible_installments()).alias("mean_installments"),
        )
    )
    month_total = F.sum("cents").over(Window.partitionBy(MONTH))
    return totals.select(
        MONTH,
        "payment_type",
        "payments",
        "orders",
        from_cents("cents").alias("paid_amount"),
        F.try_divide("cents", month_total).alias("share_of_month"),
        "mean_installments",
    )


def allocate_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's payment to its sellers in proportion to the amount each is due.

    Uses the largest remainder method: shares are rounded down, and leftover cents go to the largest
    remainders, with ties broken by lowest seller id. Integer arithmetic ensures that an order's
    shares sum exactly to its payment.
    """
    due = (
        items.dropna(subset=["order_id", "seller_id"])
        .groupBy("order_id", "seller_id")
        .agg(F.sum(cents("price") + cents("freight_value")).alias("due_cents"))
        .filter(F.col("due_cents") > 0)
    )
    paid = payments.groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid"))
    totals = due.groupBy("order_id").agg(F.sum("due_cents").alias("all_due"))
    joined = skew_join(
        due, totals.join(paid.filter(F.col("paid") > 0), "order_id"), "order_id"
    )
    shares = joined.withColumn(
        "claim", F.col("paid").cast("decimal(19,0)") * F.col("due_cents")
    )
    shares = shares.withColumns(
        {
            "whole": F.expr("claim div all_due"),
            "largest_first": -F.expr("claim % all_due"),
        }
    )

    by_remainder = OrderedGroups.of(shares, "order_id", ["largest_first", "seller_id"])
    ranked = by_remainder.with_totals(sellers=F.lit(1), given=F.col("whole")).rows
    leftover_cents = F.col("paid") - F.col("given.all")
    allocated = F.col("whole") + (F.col("sellers.before") < leftover_cents).cast(
        "bigint"
    )
    return ranked.select(
        "order_id", "seller_id", "due_cents", allocated.alias("allocated_cents")
    )


def installment_schedule(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the cents due by purchase month and due month, for positive payments only.

    The first installment is due in the purchase month and includes the remainder. Payments with the
    same month and installment count are aggregated before being exploded into due months.
    """
    plans = (
        with_purchase_time(payments, orders)
        .select(
            month_start(PURCHASED_AT).alias("start"),
            F.coalesce(plausible_installments(), F.lit(1)).alias("months"),
            cents("payment_value").alias("cents"),
        )
        .filter(F.col("cents") > 0)
        .groupBy("start", "months")
        .agg(
            F.count("*").alias("payments"),
            F.sum(F.expr("cents div months")).alias("monthly"),
            F.sum(F.expr("cents % months")).alias("odd"),
        )
    )
    due_cents = F.col("monthly") + F.when(F.col("step") == 0, F.col("odd")).otherwise(0)
    return (
        plans.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .groupBy(
            month_key("start").alias(MONTH),
            month_key(F.add_months("start", "step")).alias("due_month"),
        )
        .agg(
            F.sum("payments").alias("installments"), F.sum(due_cents).alias("due_cents")
        )
    )
