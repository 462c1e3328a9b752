"""Dimension table builders.

The four core dimensions deduplicate on the full row, not on the id. An id with two addresses keeps
both rows, because the source does not indicate which is correct.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_parts, day_key, day_of
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import build_date_spine, merge_by_id
from salesmart.operators.sieve import reduce_duplicate_keys
from salesmart.operators.sizes import fits_broadcast
from salesmart.schemas import (
    CATEGORY,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
    get_column_names,
)
from salesmart.star.conformed import ZIP_PREFIX, zip_locations

PRODUCT_ATTRIBUTES = (
    "product_id",
    CATEGORY,
    "product_name_lenght",
    "product_description_lenght",
)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Return the distinct customer accounts with their buyer ids and addresses."""
    return _deduplicate(customers.select(get_column_names(CUSTOMERS)))


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """Return the distinct sellers with their addresses."""
    return _deduplicate(sellers.select(get_column_names(SELLERS)))


def product_dimension(products: DataFrame) -> DataFrame:
    """Return the distinct product listings, excluding the photo, weight and size columns."""
    return _deduplicate(products.select(*PRODUCT_ATTRIBUTES))


def _deduplicate(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. For large tables, only hashes and duplicates are shuffled."""
    if fits_broadcast(df):
        return df.distinct()
    return reduce_duplicate_keys(
        df, df.columns, lambda duplicates: duplicates.distinct()
    )


def with_calendar(df: DataFrame, time_col: str) -> DataFrame:
    """Add the day key ``date_id`` and calendar attributes from a timestamp or date column."""
    return df.withColumns({"date_id": day_key(time_col), **calendar_parts(time_col)})


def date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per distinct purchase timestamp, including null.

    ``date_id`` repeats within a day. The sales fact joins to this dimension on ``full_date``.
    """
    timestamps = orders.select(F.col(PURCHASED_AT).alias("full_date")).distinct()
    return with_calendar(timestamps, "full_date")


def day_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first purchase through the last, for facts keyed by day."""
    order_dates = orders.select(day_of(PURCHASED_AT).alias("full_date")).distinct()
    date_spine = build_date_spine(order_dates, "full_date").join(
        order_dates.withColumn("has_orders", F.lit(True)), "full_date", "left"
    )
    return with_calendar(date_spine.fillna({"has_orders": False}), "full_date").select(
        "date_id", "full_date", *calendar_parts("full_date"), "has_orders"
    )


def translated_product_dimension(
    products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Build the product dimension with each category's alphabetically first English name."""
    return skew_join(
        product_dimension(products), merge_by_id(translations), CATEGORY, "left"
    )


def geography_dimension(geolocation: DataFrame) -> DataFrame:
    """Return one row per zip prefix, with its median location and most frequent city and state."""
    city_counts = (
        geolocation.dropna(subset="geolocation_zip_code_prefix")
        .groupBy(
            F.col("geolocation_zip_code_prefix").alias(ZIP_PREFIX),
            F.col("geolocation_city").alias("city"),
            F.col("geolocation_state").alias("state"),
        )
        .count()
    )
    has_city_and_state = F.col("city").isNotNull() & F.col("state").isNotNull()
    sort_key = F.struct(-F.col("count"), "city", "state")
    top_cities = city_counts.groupBy(ZIP_PREFIX).agg(
        F.min(F.when(has_city_and_state, sort_key)).alias("place")
    )
    return top_cities.join(zip_locations(geolocation), ZIP_PREFIX, "left").select(
        ZIP_PREFIX,
        F.coalesce("points", F.lit(0)).alias("points"),
        "location.lat",
        "location.lng",
        "place.city",
        "place.state",
    )


class Dimension(NamedTuple):
    """A warehouse dimension's source table, builder and key for daily incremental loads."""

    source_table: str
    build: Callable[[DataFrame], DataFrame]
    key: str


DIM_SELLER = "dim_seller"
DIMENSIONS = {
    "dim_customer": Dimension(CUSTOMERS, customer_dimension, "customer_id"),
    "dim_product": Dimension(PRODUCTS, product_dimension, "product_id"),
    DIM_SELLER: Dimension(SELLERS, seller_dimension, "seller_id"),
    "dim_date": Dimension(ORDERS, date_dimension, "date_id"),
}
