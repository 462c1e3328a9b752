"""Entry points that train and apply models on a folder of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.defaults import BUYER_HORIZON, CUTOFF, HORIZON
from salesmart.models import (
    anomalies,
    demand,
    depots,
    recommendations,
    reviews,
    shipping,
    weights,
)
from salesmart.models.buyers import forecast_buyer_value
from salesmart.models.topics import discover_topics
from salesmart.period import Period
from salesmart.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from salesmart.sources.tables import read_tables


def delivery_days_model(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual delivery days for orders placed on or after the cutoff."""
    return shipping.predict_delivery_days(_read_shipments(spark, folder), cutoff)


def late_delivery_risk(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for orders placed on or after the cutoff."""
    return shipping.predict_lateness(_read_shipments(spark, folder), cutoff)


def freight_cost_model(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual freight cost for orders placed on or after the cutoff."""
    return shipping.predict_freight(_read_shipments(spark, folder), cutoff)


def review_sentiment_model(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict negative sentiment probability from the text of reviews on or after the cutoff."""
    return reviews.predict_sentiment(*read_tables(spark, folder, REVIEWS), cutoff)


def review_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dominant topic of each review with a comment."""
    return discover_topics(*read_tables(spark, folder, REVIEWS))


def product_weight_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weight for every product, imputing missing values."""
    return weights.impute_weights(*read_tables(spark, folder, PRODUCTS))


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend up to ten unpurchased products to each buyer with a purchase before the cutoff."""
    tables = read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS)
    return recommendations.recommend_products(*tables, cutoff)


def category_demand_forecast(
    spark: SparkSession, folder: str, horizon: Period = HORIZON
) -> DataFrame:
    """Return forecast and actual units per category for each day of the horizon."""
    return demand.forecast_demand(
        *read_tables(spark, folder, ORDERS, ITEMS, PRODUCTS), horizon
    )


def buyer_value_forecast(
    spark: SparkSession, folder: str, horizon: Period = BUYER_HORIZON
) -> DataFrame:
    """Return existing buyers' order probability and expected and actual spend for the horizon."""
    return forecast_buyer_value(
        *read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS), horizon
    )


def depot_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Place twelve depots and assign each zip prefix to the nearest one."""
    return depots.place_depots(*read_tables(spark, folder, CUSTOMERS, GEOLOCATION))


def unusual_order_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's anomaly score and the reason for it."""
    tables = read_tables(spark, folder, ORDERS, ITEMS, PAYMENTS, CUSTOMERS, PRODUCTS)
    return anomalies.score_unusual_orders(*tables)


def _read_shipments(spark: SparkSession, folder: str) -> shipping.Shipments:
    table_names = ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION
    return shipping.Shipments.of(*read_tables(spark, folder, *table_names))
