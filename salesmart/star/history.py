"""Slowly changing dimensions (SCD Type 1 and Type 2) built from the seller address change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_key
from salesmart.operators.joins import skew_join, anti_join
from salesmart.operators.ordered import OrderedGroups, as_of_join
from salesmart.operators.rows import latest_changes, merge_by_id, union_all
from salesmart.schemas import PURCHASED_AT
from salesmart.star.conformed import with_purchase_time
from salesmart.workspace import materialize

ADDRESS_COLUMNS = ("seller_zip_code_prefix", "seller_city", "seller_state")


def upsert_seller_addresses(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each seller's latest change, replacing all of that seller's rows (SCD Type 1).

    ``last_changed_at`` stores the change timestamp. Changes older than the stored timestamp are
    ignored, so late-arriving records do not overwrite newer data.
    """
    if "last_changed_at" not in dimension.columns:
        dimension = dimension.withColumn(
            "last_changed_at", F.lit(None).cast("timestamp_ntz")
        )
    last_applied = dimension.groupBy("seller_id").agg(
        F.max("last_changed_at").alias("applied_at")
    )
    updates = (
        skew_join(
            latest_changes(changes, "seller_id"), last_applied, "seller_id", "left"
        )
        .filter(
            F.col("applied_at").isNull() | (F.col("changed_at") >= F.col("applied_at"))
        )
        .select(
            "seller_id", *ADDRESS_COLUMNS, F.col("changed_at").alias("last_changed_at")
        )
    )
    return union_all([anti_join(dimension, updates, "seller_id"), updates])


def build_seller_history(sellers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 address history, with each version valid in ``[valid_from, valid_to)``.

    The address in ``sellers`` is the first version and has a null ``valid_from``. If changes share
    a timestamp, the last one in the log is used. No-op changes do not create a new version.
    """
    deduplicated_changes = latest_changes(changes, ["seller_id", "changed_at"])
    addresses = union_all([merge_by_id(sellers), deduplicated_changes]).select(
        "seller_id",
        F.col("changed_at").alias("valid_from"),
        F.struct(*ADDRESS_COLUMNS).alias("address"),
    )
    versions = (
        OrderedGroups.of(addresses, "seller_id", "valid_from")
        .with_previous("earlier_address", F.col("address"))
        .keep(~F.col("address").eqNullSafe(F.col("earlier_address")))
        .with_position("earlier_versions")
        .with_next("valid_to", F.col("valid_from"))
    )
    return versions.rows.select(
        "seller_id",
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        "address.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def build_versioned_item_facts(
    orders: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """Build one fact row per item with a purchase timestamp, adding ``seller_version`` as of then.

    Reports can join to the output of ``build_seller_history`` on id and version, avoiding a range
    join. The version is null if the seller had none at the time of purchase.
    """
    join_keys = ["seller_id", PURCHASED_AT]
    dated_items = materialize(
        with_purchase_time(items.drop("shipping_limit_date"), orders)
    )
    versions = history.select(
        "seller_id", F.col("valid_from").alias(PURCHASED_AT), "version"
    )
    version_lookup = as_of_join(
        dated_items.select(join_keys).distinct(), versions, *join_keys, "version"
    )
    return skew_join(dated_items, version_lookup, join_keys, "left").select(
        day_key(PURCHASED_AT).alias("date_id"),
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("version").alias("seller_version"),
        F.col("price").alias("sales_amount"),
        "freight_value",
    )
