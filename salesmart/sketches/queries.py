"""Approximate queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from salesmart.sketches import buyers, items
from salesmart.sources.tables import read_tables
from salesmart.workspace import materialize


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize daily buyer sketches and merge them to estimate distinct buyers per period."""
    sketches = buyers.daily_buyer_sketches(
        *read_tables(spark, folder, ORDERS, CUSTOMERS)
    )
    return buyers.buyers_by_period(materialize(sketches))


def approx_category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return buyers.category_overlap(
        *read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS, PRODUCTS)
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate six price percentiles per category."""
    return items.price_quantiles(*read_tables(spark, folder, ITEMS, PRODUCTS))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sellers and products with the most items."""
    return items.heavy_hitters(*read_tables(spark, folder, ITEMS))
