"""Conformed views of the source tables, which keep all facts, reports and models consistent.

Each view has one row per id or joins only to deduplicated tables, so duplicate ids never inflate
sales through join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import exact_medians
from salesmart.operators.rows import merge_by_id
from salesmart.schemas import BUYER_ID, CATEGORY, PURCHASED_AT

ZIP_PREFIX = "zip_code_prefix"
LOW_SCORE = 2


def dated_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order with a non-null purchase timestamp."""
    return merge_by_id(orders).filter(F.col(PURCHASED_AT).isNotNull())


def with_purchase_time(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the purchase timestamp to items, payments or reviews, dropping rows without one."""
    return skew_join(
        df, dated_orders(orders).select("order_id", PURCHASED_AT), "order_id"
    )


def with_category(
    items: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each item's category; an inner join drops items with no matching product."""
    return skew_join(
        items, merge_by_id(products).select("product_id", CATEGORY), "product_id", how
    )


def with_customer(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Add customer attributes to each order, with nulls where no customer matches."""
    customer_lookup = merge_by_id(customers).select("customer_id", *attributes)
    return skew_join(orders, customer_lookup, "customer_id", "left")


def buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order id, buyer id and purchase timestamp of every order that has all three."""
    orders_with_buyer = with_customer(dated_orders(orders), customers, BUYER_ID).dropna(
        subset=BUYER_ID
    )
    return orders_with_buyer.select("order_id", BUYER_ID, PURCHASED_AT)


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a valid score, from 1 to 5."""
    return reviews.filter(_has_valid_score())


def last_score() -> Column:
    """Aggregate to the latest valid score. Null timestamps are oldest; the lowest score wins ties."""
    sort_key = F.struct("review_answer_timestamp", -F.col("review_score"))
    return F.max_by("review_score", F.when(_has_valid_score(), sort_key)).alias(
        "last_score"
    )


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the ``location`` and number of valid ``points`` for each zip prefix that has any.

    The location is the median latitude and longitude, which is robust to sign-flipped outliers.
    """
    valid_points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(ZIP_PREFIX),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    ).filter(
        F.col(ZIP_PREFIX).isNotNull() & (F.abs("lat") <= 90) & (F.abs("lng") <= 180)
    )
    coordinates = valid_points.unpivot(ZIP_PREFIX, ["lat", "lng"], "axis", "degrees")
    medians = exact_medians(coordinates, [ZIP_PREFIX, "axis"], "degrees")
    location_fields = [
        F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
        for axis in ("lat", "lng")
    ]
    return medians.groupBy(ZIP_PREFIX).agg(
        F.max("count").alias("points"), F.struct(*location_fields).alias("location")
    )


def with_location(
    df: DataFrame, locations: DataFrame, zip_col: str, output_col: str
) -> DataFrame:
    """Add the location of the zip prefix in ``zip_col`` as ``output_col``, or null if unmatched."""
    lookup = locations.select(
        F.col(ZIP_PREFIX).alias(zip_col), F.col("location").alias(output_col)
    )
    return skew_join(df, lookup, zip_col, "left")


def _has_valid_score() -> Column:
    return F.col("review_score").between(1, 5)
