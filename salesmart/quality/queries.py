"""Data quality checks run on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.slicing import Tables
from salesmart.quality import drift, links, orders, places, profile, reconcile
from salesmart.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SOURCE_SCHEMAS,
)
from salesmart.sources.tables import ParquetSource, read_tables
from salesmart.sources.warehouse import FACT_SALES
from salesmart.star.schema import FACT_JOIN_KEYS, build_star_schema
from salesmart.workspace import materialize, new_folder_path


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct counts and min/max for every column of the nine source tables."""
    return profile.profile_columns(_read_source_tables(spark, folder))


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each table's assumed primary key for nulls, duplicates and conflicts."""
    return profile.audit_keys(_read_source_tables(spark, folder))


def source_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphan rows and unreferenced parents for every foreign key in the source tables."""
    return links.audit_foreign_keys(_read_source_tables(spark, folder))


def source_link_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest repairs for foreign keys that fail to match only because of formatting."""
    return links.suggest_foreign_key_repairs(_read_source_tables(spark, folder))


def star_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact rows that a join to each dimension would drop or duplicate."""
    star = build_star_schema(ParquetSource(spark, folder).snapshot())
    keys = materialize(
        star[FACT_SALES].select([column for column, _ in FACT_JOIN_KEYS.values()])
    )
    return links.audit_star_joins({**star, FACT_SALES: keys})


def fact_dropped_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write the items dropped from the fact table to a quarantine folder, and return them."""
    table_names = ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS
    dropped_items = reconcile.find_dropped_items(
        *read_tables(spark, folder, *table_names)
    )
    quarantine_path = new_folder_path(spark, "quarantine")
    dropped_items.hint("rebalance").write.parquet(quarantine_path)
    return spark.read.schema(dropped_items.schema).parquet(quarantine_path)


def fact_inflation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the orders whose sales the fact table overstates, and by how much."""
    return reconcile.fact_inflation(ParquetSource(spark, folder).snapshot())


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's amount due against its payments."""
    return reconcile.payment_balances(*read_tables(spark, folder, ITEMS, PAYMENTS))


def order_timeline_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose timestamps are missing or out of sequence."""
    return orders.timeline_violations(*read_tables(spark, folder, ORDERS))


def daily_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per day and flag anomalous volumes."""
    return orders.daily_volumes(*read_tables(spark, folder, ORDERS))


def missed_order_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find purchase dates with orders that are in the change log but not in the orders table."""
    return reconcile.missed_orders(*read_tables(spark, folder, ORDER_CHANGES, ORDERS))


def city_name_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Map every spelling of a city to its canonical name."""
    return places.conform_city_names(
        *read_tables(spark, folder, CUSTOMERS, SELLERS, GEOLOCATION)
    )


def city_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find rare city names that are likely misspellings of a common one."""
    return places.find_misspellings(city_name_conformance(spark, folder))


def value_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month drift in statuses, states, payment terms and categories."""
    tables = read_tables(spark, folder, ORDERS, ITEMS, PAYMENTS, CUSTOMERS, PRODUCTS)
    return drift.value_drift(*tables)


def change_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure arrival delays in the order change log, to help size a lookback or grace period."""
    return drift.arrival_delays(*read_tables(spark, folder, ORDER_CHANGES))


def _read_source_tables(spark: SparkSession, folder: str) -> Tables:
    return dict(
        zip(SOURCE_SCHEMAS, read_tables(spark, folder, *SOURCE_SCHEMAS), strict=True)
    )
