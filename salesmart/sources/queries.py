"""Round-trip a folder's Parquet tables through each storage backend, using the shared folder.

Use these queries on a new cluster or file system to verify that data is read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.rows import drop_incomplete
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SCHEMAS,
    SELLER_CHANGES,
    SELLERS,
)
from salesmart.sources.csv_files import read_csv, write_csv
from salesmart.sources.lake import Lake
from salesmart.sources.tables import read_tables
from salesmart.sources.warehouse import Warehouse
from salesmart.star.dimensions import DIM_SELLER, seller_dimension
from salesmart.workspace import new_folder_path


def csv_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Export the items to CSV and read them back, enforcing their declared schema."""
    path = write_csv(*read_tables(spark, folder, ITEMS), new_folder_path(spark, ITEMS))
    return read_csv(spark, path, SCHEMAS[ITEMS])


def csv_inferred_read(spark: SparkSession, folder: str) -> DataFrame:
    """Export the payments to CSV and read them back with schema inference."""
    path = write_csv(
        *read_tables(spark, folder, PAYMENTS), new_folder_path(spark, PAYMENTS)
    )
    return read_csv(spark, path)


def csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Export the products to CSV, overwrite the export with its complete rows, and read it back."""
    export_path = new_folder_path(spark, PRODUCTS)
    path = write_csv(*read_tables(spark, folder, PRODUCTS), export_path)
    path = write_csv(
        drop_incomplete(read_csv(spark, path, SCHEMAS[PRODUCTS])), export_path
    )
    return read_csv(spark, path, SCHEMAS[PRODUCTS])


def lake_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orders to a lake, partitioned by month, and read them back."""
    lake = Lake.scratch(spark)
    lake.replace(ORDERS, *read_tables(spark, folder, ORDERS))
    return lake.read(ORDERS)


def lake_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return a lake table after appending the orders and their change log, keeping duplicates."""
    lake = Lake.scratch(spark)
    for df in read_tables(spark, folder, ORDERS, ORDER_CHANGES):
        lake.append(ORDERS, df)
    return lake.read(ORDERS)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customers to a warehouse table and read it back by name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(CUSTOMERS, *read_tables(spark, folder, CUSTOMERS))
    return warehouse.read(CUSTOMERS)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Return a seller table after overwriting it with its own deduplicated rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(DIM_SELLER, *read_tables(spark, folder, SELLERS))
    warehouse.replace(DIM_SELLER, seller_dimension(warehouse.read(DIM_SELLER)))
    return warehouse.read(DIM_SELLER)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return a table after appending the sellers and their change log, keeping duplicates."""
    warehouse = Warehouse.scratch(spark)
    for df in read_tables(spark, folder, SELLERS, SELLER_CHANGES):
        warehouse.append(SELLERS, df)
    return warehouse.read(SELLERS)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller dimension after two null-safe insert-if-absent loads of its change log."""
    sellers, changes = map(
        seller_dimension, read_tables(spark, folder, SELLERS, SELLER_CHANGES)
    )
    warehouse = Warehouse.scratch(spark)
    for df in (sellers, changes, changes):
        warehouse.insert_new(DIM_SELLER, df, "seller_id", match_nulls=True)
    return warehouse.read(DIM_SELLER)
