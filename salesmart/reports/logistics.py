"""Logistics reports: delivery times, freight, seller coverage, backlog and status transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import (
    SECONDS_PER_HOUR,
    day_of,
    days_between,
    seconds_between,
)
from salesmart.functions.geo import distance_km, grid_cell
from salesmart.functions.text import label
from salesmart.operators.joins import skew_join, tiled_join
from salesmart.operators.ordered import OrderedGroups
from salesmart.operators.rows import build_date_spine, merge_by_id, union_all
from salesmart.schemas import DELIVERED, ESTIMATED_DELIVERY, PURCHASED_AT, SHIPPED_AT
from salesmart.star.conformed import (
    ZIP_PREFIX,
    dated_orders,
    with_customer,
    with_location,
    zip_locations,
)
from salesmart.workspace import materialize

ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_by_lane(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Summarise delivery days and late orders per lane (seller state to customer state).

    An order counts once in every lane used by its items. Percentiles are exact, and are computed
    from each lane's histogram of delivery days.
    """
    lane = ["seller_state", "customer_state"]
    delivered = merge_by_id(orders).filter(F.col(DELIVERED) >= F.col(PURCHASED_AT))
    destinations = with_customer(delivered, customers, "customer_state")
    origins = skew_join(items, merge_by_id(sellers), "seller_id").select(
        "order_id", "seller_state"
    )
    histogram = (
        skew_join(origins.distinct(), destinations, "order_id")
        .dropna(subset=lane)
        .groupBy(*lane, days_between(PURCHASED_AT, DELIVERED).alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(days_between(ESTIMATED_DELIVERY, DELIVERED) > 0).alias("late"),
        )
        .withColumn(
            "arrived", F.sum("orders").over(Window.partitionBy(lane).orderBy("days"))
        )
        .withColumn("total", F.sum("orders").over(Window.partitionBy(lane)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("arrived") * 100 >= F.col("total") * percent, F.col("days"))
        )

    return histogram.groupBy(lane).agg(
        F.sum("orders").alias("orders"),
        (F.sum(F.col("days") * F.col("orders")) / F.sum("orders")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.sum("late").alias("late_orders"),
    )


def freight_by_distance(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 100,
) -> DataFrame:
    """Compute mean freight per seller-customer distance band; unknown distances get a null band."""
    locations = materialize(zip_locations(geolocation))
    order_zips = with_customer(
        merge_by_id(orders), customers, "customer_zip_code_prefix"
    )
    destinations = with_location(
        order_zips, locations, "customer_zip_code_prefix", "destination"
    )
    origins = with_location(
        merge_by_id(sellers), locations, "seller_zip_code_prefix", "origin"
    )

    shipments = skew_join(
        items.dropna(subset="freight_value"), origins, "seller_id", "left"
    )
    shipments = skew_join(shipments, destinations, "order_id", "left")
    return (
        shipments.withColumn("km", distance_km("origin", "destination"))
        .groupBy(
            (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_km")
        )
        .agg(
            F.count("*").alias("items"),
            F.avg("km").alias("mean_km"),
            F.avg("freight_value").alias("mean_freight"),
        )
    )


def sellers_within_reach(
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    radius_km: float = 50.0,
) -> DataFrame:
    """Count sellers within ``radius_km`` of each customer zip prefix, with the nearest distance.

    Both sides are pre-aggregated by prefix, and distances are only computed between prefixes in the
    same or adjacent grid cells. Dense cells are split across tasks to limit skew.
    """
    locations = materialize(zip_locations(geolocation).select(ZIP_PREFIX, "location"))
    cell = grid_cell("location", radius_km)

    def count_by_prefix(
        df: DataFrame, prefix_column: str, count_column: str
    ) -> DataFrame:
        by_prefix = merge_by_id(df).groupBy(F.col(prefix_column).alias(ZIP_PREFIX))
        geocoded = by_prefix.agg(F.count("*").alias(count_column)).join(
            locations, ZIP_PREFIX
        )
        return geocoded.withColumns(cell)

    customer_zips = materialize(
        count_by_prefix(customers, "customer_zip_code_prefix", "customers")
    )
    seller_zips = count_by_prefix(sellers, "seller_zip_code_prefix", "sellers")
    seller_zips = seller_zips.select(*cell, "sellers", F.col("location").alias("shop"))
    for axis in cell:
        seller_zips = seller_zips.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )

    nearby_sellers = (
        tiled_join(customer_zips, seller_zips, list(cell), spread_by=ZIP_PREFIX)
        .withColumn("km", distance_km("location", "shop"))
        .filter(F.col("km") <= radius_km)
        .groupBy(ZIP_PREFIX)
        .agg(
            F.sum("sellers").alias("sellers_in_reach"), F.min("km").alias("nearest_km")
        )
    )
    coverage = customer_zips.select(ZIP_PREFIX, "customers").join(
        nearby_sellers, ZIP_PREFIX, "left"
    )
    return coverage.fillna({"sellers_in_reach": 0})


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count the orders that are open, in transit and overdue at the end of each day.

    Rather than being exploded into one row per open day, each order emits +1 on the day it enters
    a state and -1 on the day it is delivered. The backlog is the running total of these deltas.
    """
    valid_orders = dated_orders(orders).filter(
        ~label("order_status").isin(*ABANDONED_STATUSES)
    )
    purchased = day_of(PURCHASED_AT)
    delivered = day_of(DELIVERED)
    states = {
        "open_orders": purchased,
        "in_transit": day_of(SHIPPED_AT),
        "overdue": F.date_add(day_of(ESTIMATED_DELIVERY), 1),
    }
    deltas = []
    for state, day in states.items():
        start = F.when(day.isNotNull(), F.greatest(day, purchased))
        end = F.when(
            start.isNotNull() & delivered.isNotNull(), F.greatest(start, delivered)
        )
        deltas += [
            F.struct(
                F.lit(state).alias("state"),
                date.alias("day"),
                F.lit(delta).alias("step"),
            )
            for date, delta in ((start, 1), (end, -1))
        ]
    daily_deltas = materialize(
        valid_orders.select(F.inline(F.array(*deltas)))
        .dropna(subset="day")
        .groupBy("state", "day")
        .agg(F.sum("step").alias("step"), F.bool_or(F.col("step") > 0).alias("entered"))
    )

    purchase_days = daily_deltas.filter(
        (F.col("state") == "open_orders") & F.col("entered")
    )
    date_spine = build_date_spine(purchase_days, "day").select(
        "day",
        F.explode(F.lit(list(states))).alias("state"),
        F.lit(True).alias("is_reported"),
    )
    running_window = Window.partitionBy("state").orderBy("day")
    timeline = union_all([daily_deltas, date_spine]).fillna({"step": 0})
    running_totals = timeline.withColumn("level", F.sum("step").over(running_window))
    backlog = {
        state: F.max(F.when(F.col("state") == state, F.col("level")))
        for state in states
    }
    return (
        running_totals.filter("is_reported")
        .groupBy(F.col("day").alias("backlog_date"))
        .agg(
            backlog["open_orders"].alias("open_orders"),
            (backlog["open_orders"] - backlog["in_transit"]).alias("awaiting_carrier"),
            backlog["in_transit"].alias("in_transit"),
            backlog["overdue"].alias("overdue"),
        )
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Compute the frequency and duration in hours of each order status transition."""
    events = changes.dropna(subset="order_id").select(
        "order_id", "changed_at", "change_id", label("order_status").alias("status")
    )
    timeline = OrderedGroups.of(
        events.distinct(), "order_id", ["changed_at", "change_id"]
    )
    transitions = timeline.with_previous(
        "before", F.struct("status", "changed_at")
    ).rows
    hours = seconds_between("before.changed_at", "changed_at") / SECONDS_PER_HOUR
    totals = (
        transitions.dropna(subset="before")
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    share = (F.col("transitions") / outgoing_total).alias("share")
    return totals.select(
        "from_status", "to_status", "transitions", share, "mean_hours", "max_hours"
    )
