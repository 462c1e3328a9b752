"""Anomaly detection that flags orders for manual review and reports the main reason for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import SECONDS_PER_DAY, seconds_between
from salesmart.functions.money import money_sum
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import merge_by_id, global_aggregate
from salesmart.schemas import APPROVED_AT, CATEGORY, DELIVERED, PURCHASED_AT
from salesmart.star.conformed import with_category, with_customer
from salesmart.workspace import materialize

# Minimum scale for each signal. Most orders are paid to the cent and at the list price, so without
# a floor the slightest difference would produce an infinite z-score.
SIGNALS = {
    "price": 0.25,
    "freight": 0.25,
    "item_count": 0.5,
    "payment_gap": 0.1,
    "payment_count": 0.5,
    "installments": 0.5,
    "approval_time": 0.5,
    "delivery_time": 0.25,
}
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Number of sales at which a product's own median price gets 50% of the weight.
_PRICE_PRIOR_SALES = 2


def score_unusual_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    review_threshold: float = 5.0,
) -> DataFrame:
    """Score each order by the largest absolute robust z-score among its signals.

    Z-scores use the median and interquartile range so that outliers cannot inflate the scale and
    go undetected. ``main_reason`` names the top signal. Each signal's ``_deviation`` column holds
    its signed z-score, or null if the order lacks the required data.
    """
    signals = materialize(_order_signals(orders, items, payments, customers, products))
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in SIGNALS
    ]
    signals = signals.withColumn(
        "quartiles", global_aggregate(signals, F.struct(*quartiles))
    )

    deviations = {}
    for name, min_scale in SIGNALS.items():
        q1, median, q3 = (F.col("quartiles")[name][index] for index in range(3))
        scale = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(min_scale))
        deviations[f"{name}_deviation"] = (F.col(name) - median) / scale
    max_deviation = F.greatest(
        *(
            F.struct(
                F.abs(f"{name}_deviation").alias("size"), F.lit(name).alias("signal")
            )
            for name in SIGNALS
        )
    )
    score = F.coalesce(max_deviation["size"], F.lit(0.0))
    return signals.withColumns(deviations).select(
        "order_id",
        score.alias("score"),
        F.when(score > 0, max_deviation["signal"]).alias("main_reason"),
        (score > review_threshold).alias("needs_review"),
        *deviations,
    )


def _order_signals(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compute log-scaled signals per order, using asinh where values may be zero or negative."""
    markup = F.asinh("price") - F.asinh("list_price")
    item_agg = (
        _with_smoothed_median_price(items, products)
        .groupBy("order_id")
        .agg(
            F.max(F.struct(F.abs(markup), markup.alias("markup")))["markup"].alias(
                "price"
            ),
            F.asinh(F.avg("freight_value")).alias("freight"),
            F.log(F.count("*")).alias("item_count"),
            (money_sum("price") + money_sum("freight_value")).alias("due"),
        )
    )
    payment_agg = payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("paid"),
        F.log(F.count("*")).alias("payment_count"),
        F.asinh(F.max("payment_installments")).alias("installments"),
    )
    enriched = (
        merge_by_id(orders)
        .join(item_agg, "order_id", "left")
        .join(payment_agg, "order_id", "left")
    )
    enriched = materialize(with_customer(enriched, customers, "customer_state"))
    state_freight = enriched.groupBy("customer_state").agg(
        _median("freight").alias("local_freight")
    )

    def scale_elapsed_days(timestamp_col: str) -> Column:
        return F.asinh(seconds_between(PURCHASED_AT, timestamp_col) / SECONDS_PER_DAY)

    derived_signals = {
        "freight": F.col("freight") - F.col("local_freight"),
        "payment_gap": F.asinh("paid") - F.asinh("due"),
        "approval_time": scale_elapsed_days(APPROVED_AT),
        "delivery_time": scale_elapsed_days(DELIVERED),
    }
    joined = skew_join(enriched, state_freight, "customer_state", match_nulls=True)
    return joined.withColumns(derived_signals).select("order_id", *SIGNALS)


def _with_smoothed_median_price(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``list_price``, the product's median price shrunk towards its category's median.

    Shrinkage is stronger for products with fewer sales.
    """
    medians = items.groupBy("product_id").agg(
        _median("price").alias("median"), F.count("price").alias("sales")
    )
    medians = materialize(with_category(medians, products))
    category_medians = medians.groupBy(CATEGORY).agg(_median("median").alias("typical"))
    weight = F.col("sales") ** 2 / (F.col("sales") ** 2 + _PRICE_PRIOR_SALES**2)
    smoothed_price = F.sinh(
        weight * F.asinh("median") + (1 - weight) * F.asinh("typical")
    )
    prices = skew_join(medians, category_medians, CATEGORY, match_nulls=True).select(
        "product_id", F.coalesce(smoothed_price, "typical").alias("list_price")
    )
    return skew_join(items, prices, "product_id", "left")


def _median(column: str) -> Column:
    return F.percentile_approx(column, 0.5, 1_000)
