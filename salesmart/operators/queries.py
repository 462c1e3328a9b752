"""Individual steps of the nightly job, as standalone queries on a folder of Parquet tables.

Use them to debug a fact table by checking which rows a join or filter keeps, drops or duplicates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.defaults import RUN_DATE
from salesmart.operators.joins import (
    anti_join_batch,
    pad_missing_keys,
    skew_join,
    semi_join,
)
from salesmart.operators.rows import drop_incomplete, union_all
from salesmart.operators.slicing import RELATED_TABLES
from salesmart.period import Period
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    LAKE_KEYS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLER_CHANGES,
    SELLERS,
)
from salesmart.sources.tables import ParquetSource, read_tables
from salesmart.star.dimensions import with_calendar


def join_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join items to orders, dropping orders without items."""
    orders, items = read_tables(spark, folder, ORDERS, ITEMS)
    return skew_join(
        items, orders.select("order_id", "customer_id", PURCHASED_AT), "order_id"
    )


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join orders to customers, returning each order row once per match."""
    orders, customers = read_tables(spark, folder, ORDERS, CUSTOMERS)
    return skew_join(orders, customers.select("customer_id"), "customer_id")


def join_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join items to sellers, returning each item once per match."""
    items, sellers = read_tables(spark, folder, ITEMS, SELLERS)
    return skew_join(items, sellers.select("seller_id"), "seller_id")


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join items to products, returning each item once per match."""
    items, products = read_tables(spark, folder, ITEMS, PRODUCTS)
    return skew_join(items, products.select("product_id"), "product_id")


def join_payments_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left join orders to their payment values; unmatched order rows appear once with null."""
    return _with_optional(spark, folder, PAYMENTS, "payment_value")


def join_reviews_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left join orders to their review ids; unmatched order rows appear once with null."""
    return _with_optional(spark, folder, REVIEWS, "review_id")


def join_anti_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log records for sellers missing from the sellers table."""
    return anti_join_batch(
        *read_tables(spark, folder, SELLER_CHANGES, SELLERS), "seller_id"
    )


def lake_day_filter(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the order rows purchased on ``run_date``."""
    return (
        ParquetSource(spark, folder)
        .read(ORDERS)
        .filter(Period.day(run_date).contains(PURCHASED_AT))
    )


def lake_key_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Semi join products to items, preserving duplicate product rows."""
    return semi_join(*read_tables(spark, folder, PRODUCTS, ITEMS), "product_id")


def batch_row_count(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the order rows to load for ``run_date``."""
    return lake_day_filter(spark, folder, run_date).agg(
        F.lit(run_date).alias("run_date"), F.count("*").alias("order_rows")
    )


def key_set(spark: SparkSession, folder: str, run_date: date = RUN_DATE) -> DataFrame:
    """Return the distinct order, customer, seller and product ids referenced by a daily load."""
    tables = ParquetSource(spark, folder).slice(Period.day(run_date))
    keys = union_all(
        tables[parent].unpivot(
            [], sorted({LAKE_KEYS[n] for n in names}), "key_name", "key_value"
        )
        for parent, names in RELATED_TABLES.items()
    )
    return keys.dropna().distinct()


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact duplicates from the items, keeping rows that only share a key."""
    return ParquetSource(spark, folder).read(ITEMS).distinct()


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop product rows with a missing value in any column."""
    return drop_incomplete(*read_tables(spark, folder, PRODUCTS))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Select the item columns used by the sales fact, renamed to match its schema."""
    [items] = read_tables(spark, folder, ITEMS)
    sales_amount = F.col("price").alias("sales_amount")
    return items.select(
        "order_id", "product_id", "seller_id", sales_amount, "freight_value"
    )


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order row's purchase timestamp with its date key and calendar attributes."""
    [orders] = read_tables(spark, folder, ORDERS)
    return with_calendar(orders.select("order_id", PURCHASED_AT), PURCHASED_AT)


def _with_optional(
    spark: SparkSession, folder: str, table: str, column: str
) -> DataFrame:
    orders, details = read_tables(spark, folder, ORDERS, table)
    orders = orders.select("order_id", "customer_id", PURCHASED_AT)
    padded = pad_missing_keys(
        details.select("order_id", column).dropna(subset="order_id"), orders, "order_id"
    )
    return skew_join(orders, padded, "order_id", match_nulls=True)
