"""Queries that build facts and dimensions directly from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLER_CHANGES,
    SELLERS,
    TRANSLATIONS,
)
from salesmart.sources.tables import ParquetSource, read_tables
from salesmart.star import dimensions, facts, history


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact, with one row per item, payment and review combination in an order."""
    return facts.sales_facts(ParquetSource(spark, folder).snapshot())


def fact_sales_item_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Build the item-grain sales fact, in which price and freight are additive."""
    table_names = ORDERS, ITEMS, PAYMENTS, CUSTOMERS, SELLERS, PRODUCTS
    return facts.build_item_facts(*read_tables(spark, folder, *table_names))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order-grain fact, with no double counting."""
    return facts.build_order_facts(
        *read_tables(spark, folder, ORDERS, ITEMS, PAYMENTS, REVIEWS)
    )


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct customer accounts."""
    return dimensions.customer_dimension(*read_tables(spark, folder, CUSTOMERS))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product listings."""
    return dimensions.product_dimension(*read_tables(spark, folder, PRODUCTS))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct sellers."""
    return dimensions.seller_dimension(*read_tables(spark, folder, SELLERS))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar attributes for every distinct purchase timestamp."""
    return dimensions.date_dimension(*read_tables(spark, folder, ORDERS))


def dim_date_day_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar attributes for every day, without gaps."""
    return dimensions.day_dimension(*read_tables(spark, folder, ORDERS))


def dim_product_english(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with English category names."""
    tables = read_tables(spark, folder, PRODUCTS, TRANSLATIONS)
    return dimensions.translated_product_dimension(*tables)


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return one location, city and state per zip prefix."""
    return dimensions.geography_dimension(*read_tables(spark, folder, GEOLOCATION))


def dim_seller_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller address history (SCD Type 2), with each version's validity period."""
    return history.build_seller_history(
        *read_tables(spark, folder, SELLERS, SELLER_CHANGES)
    )


def fact_items_by_seller_version(spark: SparkSession, folder: str) -> DataFrame:
    """Build an item-grain fact with the seller's address version as of the time of purchase."""
    sales_tables = read_tables(spark, folder, ORDERS, ITEMS)
    return history.build_versioned_item_facts(
        *sales_tables, dim_seller_history(spark, folder)
    )
