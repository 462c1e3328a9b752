"""Predict an order's freight cost, delivery time and late delivery risk at purchase time."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import (
    SECONDS_PER_DAY,
    days_between,
    seconds_between,
    wall_clock,
)
from salesmart.functions.geo import distance_km
from salesmart.functions.money import money_sum
from salesmart.models.linear import chance, estimate, with_features
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import merge_by_id, global_aggregate
from salesmart.schemas import DELIVERED, ESTIMATED_DELIVERY, PURCHASED_AT, SHIPPED_AT
from salesmart.star.conformed import (
    dated_orders,
    with_customer,
    with_location,
    zip_locations,
)
from salesmart.workspace import materialize

# Prior weight, in orders, for smoothing a seller's handling time towards the global mean.
_SELLER_PRIOR_ORDERS = 3


@dataclass(frozen=True)
class Shipments:
    """Dated ``orders`` with customer state, and their ``items`` with distance, weight and volume."""

    orders: DataFrame
    items: DataFrame

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        items: DataFrame,
        customers: DataFrame,
        sellers: DataFrame,
        products: DataFrame,
        geolocation: DataFrame,
    ) -> Shipments:
        """Join the six tables once. Rows with unmatched dimension keys are kept with nulls."""
        locations = materialize(zip_locations(geolocation))
        zip_col = "customer_zip_code_prefix"
        customer_orders = with_customer(
            dated_orders(orders), customers, zip_col, "customer_state"
        )
        geocoded_orders = materialize(
            with_location(customer_orders, locations, zip_col, "destination").select(
                "order_id",
                PURCHASED_AT,
                SHIPPED_AT,
                DELIVERED,
                ESTIMATED_DELIVERY,
                "customer_state",
                "destination",
            )
        )
        geocoded_sellers = with_location(
            merge_by_id(sellers), locations, "seller_zip_code_prefix", "origin"
        )

        enriched_items = skew_join(items, geocoded_orders, "order_id")
        enriched_items = skew_join(
            enriched_items, geocoded_sellers, "seller_id", "left"
        )
        enriched_items = skew_join(
            enriched_items, merge_by_id(products), "product_id", "left"
        )
        length, height, width = (
            _positive_or_null(F.col(f"product_{dim}_cm")) / 10
            for dim in ("length", "height", "width")
        )
        shipment_items = enriched_items.select(
            "order_id",
            "seller_id",
            PURCHASED_AT,
            "freight_value",
            distance_km("origin", "destination").alias("km"),
            (_positive_or_null(F.col("product_weight_g")) / 1_000).alias("kg"),
            (length * height * width).alias("litres"),
        )
        return cls(geocoded_orders, materialize(shipment_items))


def predict_freight(shipments: Shipments, cutoff: date) -> DataFrame:
    """Predict freight for orders on or after the cutoff with a per-item model trained before it."""
    km = F.col("km")
    kg = F.col("kg")
    litres = F.col("litres")
    items = with_features(
        shipments.items,
        {
            "km": km,
            "kg": kg,
            "litres": litres,
            "kg_km": kg * km,
            "unweighed_litres": F.when(kg.isNull(), litres),
        },
    )
    is_training = F.col(PURCHASED_AT) < wall_clock(cutoff)
    scored = estimate(
        items.filter(is_training), F.col("freight_value"), items.filter(~is_training)
    )
    return scored.groupBy("order_id").agg(
        money_sum("freight_value").alias("actual_freight"),
        F.sum(F.greatest("estimate", F.lit(0.0))).alias("predicted_freight"),
    )


def predict_delivery_days(shipments: Shipments, cutoff: date) -> DataFrame:
    """Predict the days to delivery for orders placed on or after the cutoff.

    The model is trained on orders delivered before the cutoff. The target is log-transformed so
    that predictions reflect typical orders and are not inflated by parcels lost for months.
    """
    actual_days = _days_after_purchase(DELIVERED)
    orders = _order_features(
        shipments, actual_days.isNotNull() & (F.col(DELIVERED) < wall_clock(cutoff))
    )
    scoring_df = orders.filter(F.col(PURCHASED_AT) >= wall_clock(cutoff))
    predicted_days = F.least(
        F.greatest(F.expm1("estimate"), F.lit(0)), F.lit(sys.float_info.max)
    )
    return estimate(
        orders.filter("is_example"), F.log1p(actual_days), scoring_df
    ).select(
        "order_id",
        actual_days.alias("actual_days"),
        predicted_days.alias("predicted_days"),
    )


def predict_lateness(shipments: Shipments, cutoff: date) -> DataFrame:
    """Predict the ``risk`` that each order on or after the cutoff misses its estimated delivery."""
    is_late = days_between(ESTIMATED_DELIVERY, DELIVERED) > 0
    is_training = is_late.isNotNull() & (
        F.greatest(PURCHASED_AT, DELIVERED) < wall_clock(cutoff)
    )
    orders = _order_features(shipments, is_training)
    scoring_df = orders.filter(F.col(PURCHASED_AT) >= wall_clock(cutoff))
    return chance(orders.filter("is_example"), is_late, scoring_df).select(
        "order_id", is_late.alias("is_late"), F.col("chance").alias("risk")
    )


def _order_features(shipments: Shipments, is_training: Column) -> DataFrame:
    """Build order features, using max distance and seller delay as the last parcel sets delivery."""
    orders = shipments.orders.withColumn("is_example", is_training)
    parcels_by_order = _build_parcels(shipments.items, orders).groupBy("order_id")
    parcel_stats = parcels_by_order.agg(
        F.count("*").alias("parcels"),
        F.max("km").alias("km"),
        F.sum("kg").alias("kg"),
        F.max("slowness").alias("slowness"),
    )
    enriched_orders = materialize(orders.join(parcel_stats, "order_id", "left"))
    return with_features(
        enriched_orders.withColumn("weekday", F.weekday(PURCHASED_AT)),
        {
            "km": F.col("km"),
            "root_km": F.sqrt("km"),
            "kg": F.log1p("kg"),
            "parcels": F.log("parcels"),
            "slowness": F.col("slowness"),
            "promised_days": F.log1p(_days_after_purchase(ESTIMATED_DELIVERY)),
        },
        labels=["customer_state", "weekday"],
    )


def _build_parcels(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order and seller, with the seller's leave-one-out delay on training data."""
    log_handling_days = F.when(
        F.col("is_example"), F.log1p(_days_after_purchase(SHIPPED_AT))
    )
    delays = orders.select(
        "order_id",
        (log_handling_days - global_aggregate(orders, F.avg(log_handling_days))).alias(
            "delay"
        ),
    )
    parcels = items.groupBy("order_id", "seller_id").agg(
        F.max("km").alias("km"), F.sum("kg").alias("kg")
    )
    parcels = skew_join(parcels, delays, "order_id")
    seller_stats = parcels.groupBy("seller_id").agg(
        F.sum("delay").alias("all_delays"), F.count("delay").alias("handovers")
    )
    other_delay_sum = F.col("all_delays") - F.coalesce("delay", F.lit(0))
    other_count = F.col("handovers") - F.isnotnull("delay").cast("int")
    return skew_join(parcels, seller_stats, "seller_id", "left").withColumn(
        "slowness",
        F.coalesce(other_delay_sum / (other_count + _SELLER_PRIOR_ORDERS), F.lit(0)),
    )


def _days_after_purchase(timestamp_col: str) -> Column:
    days = seconds_between(PURCHASED_AT, timestamp_col) / SECONDS_PER_DAY
    return F.when(days >= 0, days)


def _positive_or_null(value: Column) -> Column:
    return F.when(value > 0, value)
