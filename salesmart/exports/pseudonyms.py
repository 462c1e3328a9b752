"""Export tables for external analysts: pseudonymised ids, no free text, generalised locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.files import VersionedFolder, get_compressed_writer
from salesmart.operators.joins import pad_missing_keys, skew_join
from salesmart.operators.rows import union_all
from salesmart.operators.slicing import Tables
from salesmart.schemas import (
    BUYER_ID,
    COMMENT_COLUMNS,
    CUSTOMERS,
    ITEMS,
    LAKE_TABLES,
    ORDERS,
)
from salesmart.workspace import run_concurrently, materialize, tidy

ID_COLUMNS = (
    "order_id",
    "customer_id",
    BUYER_ID,
    "product_id",
    "seller_id",
    "review_id",
)
MIN_BUYERS = 5

_ZIP = "customer_zip_code_prefix"
_EXCLUDED_COLUMNS = (*COMMENT_COLUMNS, _ZIP, "customer_city", "customer_state")
_MAX_ZIP_PREFIX_LENGTH = 5
# The SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK, _INNER_PAD, _OUTER_PAD = 64, 0x36, 0x5C


def export_pseudonymised(
    tables: Tables, folder: str, secret: str, min_buyers: int = MIN_BUYERS
) -> str:
    """Write all rows of the seven lake tables to a new export version, and return its path.

    Ids are hashed with ``pseudonymise_column``, so join keys still match. Review text is dropped,
    and each customer's address is generalised to an ``area``. The version is committed only after
    verifying that every area in the written files has at least ``min_buyers`` buyers. Timestamps,
    amounts and seller addresses are unchanged.
    """
    spark = tables[CUSTOMERS].sparkSession
    pseudonyms = {name: pseudonymise_column(F.col(name), secret) for name in ID_COLUMNS}

    def write_table(name: str) -> None:
        df = with_area(tables[name], min_buyers) if name == CUSTOMERS else tables[name]
        hashed_ids = {
            column: pseudonyms[column] for column in ID_COLUMNS if column in df.columns
        }
        get_compressed_writer(
            df.drop(*_EXCLUDED_COLUMNS).withColumns(hashed_ids)
        ).parquet(f"{path}/{name}.parquet")

    with tidy(spark), VersionedFolder(spark, folder).new_version() as path:
        run_concurrently(spark, write_table, LAKE_TABLES)
        area_counts_df = _count_buyers_by_area(
            spark.read.parquet(f"{path}/{CUSTOMERS}.parquet")
        )
        if not area_counts_df.filter(F.col("buyers") < min_buyers).isEmpty():
            raise RuntimeError(f"An area in {path} has fewer than {min_buyers} buyers")
    return path


def read_exported_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported items, left-joined to all matching order and customer rows."""
    items_df, orders_df, customers_df = (
        spark.read.parquet(f"{path}/{name}.parquet")
        for name in (ITEMS, ORDERS, CUSTOMERS)
    )
    items_df = items_df.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price"
    )
    orders_df = orders_df.select("order_id", "customer_id").dropna(subset="order_id")
    customers_df = customers_df.select("customer_id", BUYER_ID, "area").dropna(
        subset="customer_id"
    )
    # Placeholder rows for missing orders have a null customer_id, which also needs a match.
    null_key_df = spark.range(1).select(F.lit(None).cast("string").alias("customer_id"))
    customers_df = pad_missing_keys(
        customers_df, union_all([orders_df, null_key_df]), "customer_id"
    )
    # Join orders to customers first, so the much larger items table is shuffled only once.
    orders_df = pad_missing_keys(orders_df, items_df, "order_id")
    customer_orders_df = skew_join(
        orders_df, customers_df, "customer_id", match_nulls=True
    )
    return skew_join(items_df, customer_orders_df, "order_id", match_nulls=True)


def pseudonymise_column(text: Column, secret: str) -> Column:
    """Compute the HMAC-SHA-256 of a string column in the JVM as lowercase hex, preserving nulls.

    The padded secret is a literal in the query plan, so Spark logs are as sensitive as the secret.
    """
    if not secret:
        raise ValueError("Anyone could work out the pseudonyms of an empty secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(
        _BLOCK, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def with_area(customers_df: DataFrame, min_buyers: int) -> DataFrame:
    """Add ``area``: the longest zip code prefix shared by at least ``min_buyers`` distinct buyers.

    Prefix lengths are tried from five characters down to one, counting only rows not yet assigned
    an area. Any remaining rows get null. Later passes reread only prefixes below the threshold.
    """
    unassigned_df = customers_df.select(_ZIP, BUYER_ID).dropna(subset=_ZIP)
    assigned_dfs = []
    for length in range(_MAX_ZIP_PREFIX_LENGTH, 0, -1):
        prefix = F.when(F.length(_ZIP) >= length, F.substring(_ZIP, 1, length))
        candidates_df = unassigned_df.withColumn("area", prefix)
        valid_areas_df = _count_buyers_by_area(candidates_df).filter(
            F.col("buyers") >= min_buyers
        )
        joined_df = materialize(
            skew_join(candidates_df, valid_areas_df, "area", "left")
        )
        assigned_dfs.append(joined_df.dropna(subset="buyers").select(_ZIP, "area"))
        unassigned_df = joined_df.filter(F.isnull("buyers")).select(_ZIP, BUYER_ID)
    return skew_join(customers_df, union_all(assigned_dfs).distinct(), _ZIP, "left")


def _count_buyers_by_area(df: DataFrame) -> DataFrame:
    return (
        df.dropna(subset="area")
        .groupBy("area")
        .agg(F.count_distinct(BUYER_ID).alias("buyers"))
    )
