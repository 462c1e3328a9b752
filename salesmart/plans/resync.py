"""Sync source rows that changed after their daily load to the lake and the warehouse.

This needs no change log and covers orders of any age. The source and lake are fully scanned, but
only checksums are shuffled, and only months that contain a changed row are rewritten.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.files import get_compressed_writer, create_marker, exists
from salesmart.functions.dates import month_key
from salesmart.operators import Keys, key_list
from salesmart.operators.joins import semi_join_batch, anti_join
from salesmart.operators.rows import union_all
from salesmart.operators.sieve import BloomFilter, bloom_semi_join, bloom_anti_join
from salesmart.operators.slicing import Tables
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    LAKE_KEYS,
    MONTH,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from salesmart.sources.lake import ORDER_DETAILS, Lake
from salesmart.sources.months import months_in
from salesmart.sources.tables import Source
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.star.dimensions import DIMENSIONS
from salesmart.star.facts import FACT_INPUTS, sales_facts
from salesmart.star.schema import FACT_JOIN_KEYS
from salesmart.workspace import run_concurrently, materialize, tidy

log = logging.getLogger(__name__)

# Lake folder listing the orders whose facts need rebuilding, and its completion marker.
_JOURNAL = "resync_orders"
_APPLIED = "_APPLIED"
_REFERENCING_TABLES = {CUSTOMERS: ORDERS, SELLERS: ITEMS, PRODUCTS: ITEMS}
# Number of key hash buckets used in the first pass of a table comparison.
_GROUPS = 4_096


def resync(source: Source, lake: Lake, warehouse: Warehouse) -> None:
    """Sync the lake with the source, then update the dimensions and finally the fact table.

    If the facts were consistent with the lake, all tables end up matching a full load of the source.
    Affected orders are journaled before the lake is modified, so the next run completes an
    interrupted one. A run that finds no differences writes to no table.
    """
    spark, journal = lake.spark, lake.folder(_JOURNAL)

    def diff_table(name: str) -> DataFrame:
        return differing_keys(lake.read(name), source.read(name), LAKE_KEYS[name])

    def apply_changes(target: Lake, name: str) -> None:
        source_rows = bloom_semi_join(source.read(name), changes[name], LAKE_KEYS[name])
        target.replace_keys(name, changes[name], source_rows)

    def read_pending_orders() -> list[DataFrame]:
        path = journal.current()
        return (
            []
            if not path or exists(spark, f"{path}/{_APPLIED}")
            else [spark.read.parquet(path)]
        )

    with tidy(spark):
        diffs = run_concurrently(spark, diff_table, LAKE_KEYS)
        if changes := {
            name: keys for name, keys in diffs.items() if not keys.isEmpty()
        }:
            log.info("The source differs from the lake in %s", ", ".join(changes))
            affected = union_all(
                [*read_pending_orders(), *_affected_orders(lake, changes)]
            ).distinct()
            with journal.new_version() as path:
                get_compressed_writer(affected).parquet(path)
            run_concurrently(
                spark, partial(apply_changes, lake), changes.keys() - ORDER_DETAILS
            )
            if detail_tables := changes.keys() & ORDER_DETAILS:
                run_concurrently(
                    spark, partial(apply_changes, lake.for_filing()), detail_tables
                )
        for orders in read_pending_orders():
            run_concurrently(
                spark, partial(_update_dimension, lake, warehouse), DIMENSIONS
            )
            _replace_facts(lake, warehouse, orders)
            create_marker(spark, f"{journal.require_current()}/{_APPLIED}")


def differing_keys(old_df: DataFrame, new_df: DataFrame, by: Keys) -> DataFrame:
    """Return the keys, including null, whose values or row counts differ, with ``rows_gained``.

    Each key's checksum is the sum of its 64-bit row hashes, which misses one change in 2**64.
    Hash buckets are compared first, so keys in matching buckets are not shuffled.
    """
    keys = key_list(by)
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to the next column.
    row_hash = F.xxhash64(*old_df.columns, *map(F.isnull, old_df.columns)).cast(
        "decimal(20,0)"
    )
    signed_hashes = union_all(
        df.select(*keys, F.lit(sign).alias("_sign"), (row_hash * sign).alias("_digest"))
        for df, sign in ((old_df, -1), (new_df, 1))
    )

    def find_mismatches(df: DataFrame, *group_cols: Column | str) -> DataFrame:
        sums = F.sum("_sign").alias("rows_gained"), F.sum("_digest").alias("_sum")
        is_mismatch = (F.col("rows_gained") != 0) | (F.col("_sum") != 0)
        return df.groupBy(*group_cols).agg(*sums).filter(is_mismatch).drop("_sum")

    bucket = F.pmod(F.xxhash64(*keys), F.lit(_GROUPS))
    changed_buckets = find_mismatches(signed_hashes, bucket.alias("_group")).select(
        "_group"
    )
    candidates = signed_hashes.join(
        F.broadcast(changed_buckets), bucket == F.col("_group"), "left_semi"
    )
    return materialize(find_mismatches(candidates, *keys), compact=True)


def changed_rows(
    before: DataFrame, after: DataFrame, by: Keys | None = None
) -> DataFrame:
    """Return each distinct row whose ``copies_before`` and ``copies_after`` differ (null-safe).

    With ``by``, both inputs are Bloom-filtered on their ``differing_keys`` to reduce the shuffle.
    """
    if by:
        bloom_filter = BloomFilter.of(differing_keys(before, after, by), by)
        before = bloom_filter.caught(before)
        after = bloom_filter.caught(after)
    combined = before.withColumn("_after", F.lit(False)).union(
        after.withColumn("_after", F.lit(True))
    )
    counts = combined.groupBy(before.columns).agg(
        F.count_if(~F.col("_after")).alias("copies_before"),
        F.count_if("_after").alias("copies_after"),
    )
    return counts.filter(F.col("copies_before") != F.col("copies_after"))


def _affected_orders(lake: Lake, changes: Tables) -> list[DataFrame]:
    """Return the affected order ids for each changed table.

    Facts hold no customer, seller or product attributes, so only row count changes matter there.
    """
    affected = []
    for name, keys in changes.items():
        if name in _REFERENCING_TABLES:
            count_changes = keys.filter(F.col("rows_gained") != 0)
            keys = semi_join_batch(
                lake.read(_REFERENCING_TABLES[name]), count_changes, LAKE_KEYS[name]
            )
        affected.append(keys.select("order_id").dropna())
    return affected


def _update_dimension(lake: Lake, warehouse: Warehouse, name: str) -> None:
    dimension = DIMENSIONS[name]
    key = FACT_JOIN_KEYS[name][1]
    expected = dimension.build(lake.read(dimension.source_table))
    existing = warehouse.read(name)
    changed_keys = differing_keys(existing.select(expected.columns), expected, key)
    if changed_keys.isEmpty():
        return
    upserts = semi_join_batch(expected, changed_keys, key, match_nulls=True)
    if semi_join_batch(existing, changed_keys, key, match_nulls=True).isEmpty():
        warehouse.append(name, upserts)
    else:
        unchanged = anti_join(existing, changed_keys, key, match_nulls=True)
        warehouse.replace(name, union_all([unchanged, upserts]))


def _replace_facts(lake: Lake, warehouse: Warehouse, orders: DataFrame) -> None:
    """Rebuild the facts for the given orders, and overwrite the months in which they changed."""
    pruned_lake = lake.around(orders)
    key_cols = [MONTH, "order_id"]

    def read_for_orders(name: str) -> DataFrame:
        df = pruned_lake.read(name).select(*FACT_INPUTS[name])
        return materialize(bloom_semi_join(df, orders, "order_id"), compact=True)

    def with_month(facts: DataFrame) -> DataFrame:
        return facts.withColumn(MONTH, month_key("date_id"))

    tables = {name: pruned_lake.read(name) for name in _REFERENCING_TABLES}
    tables |= run_concurrently(lake.spark, read_for_orders, (ORDERS, *ORDER_DETAILS))
    new_facts = with_month(materialize(sales_facts(tables), compact=True))
    old_facts = with_month(
        bloom_semi_join(
            warehouse.read(FACT_SALES, pruned_lake.months), orders, "order_id"
        )
    )
    changed_keys = differing_keys(old_facts, new_facts, key_cols)
    if months := months_in(changed_keys, MONTH):
        existing = warehouse.read(FACT_SALES, months)
        existing = existing if None in months else existing.dropna(subset="date_id")
        unchanged = bloom_anti_join(with_month(existing), changed_keys, key_cols)
        upserts = semi_join_batch(new_facts, changed_keys, key_cols, match_nulls=True)
        warehouse.replace_months(
            FACT_SALES, months, unchanged.unionByName(upserts).drop(MONTH)
        )
