"""Maintenance jobs for append-only loads: upserts, late data, deduplication and compaction.

All jobs are idempotent, and existing rows remain readable if a job fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import days_between, month_key
from salesmart.operators.joins import skew_join, semi_join, anti_join
from salesmart.operators.rows import distinct_except, latest_changes, union_all
from salesmart.operators.sieve import reduce_duplicate_keys
from salesmart.period import Period
from salesmart.schemas import (
    LAKE_TABLES,
    MONTH,
    ORDERS,
    PURCHASED_AT,
    REVIEWS,
    get_column_names,
)
from salesmart.sources.lake import ORDER_DETAILS, Lake
from salesmart.sources.months import months_in
from salesmart.sources.tables import Source
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.star.dimensions import DIM_SELLER
from salesmart.star.facts import sales_facts
from salesmart.star.history import upsert_seller_addresses
from salesmart.workspace import run_concurrently, materialize, tidy


def merge_order_changes(lake: Lake, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each order into the lake, replacing all of its existing rows.

    Returns each changed order's ``merge_action``: inserted, updated, or kept if nothing differed.
    Only the affected months are rewritten, and they are committed atomically.
    """
    columns = get_column_names(ORDERS)
    latest = materialize(latest_changes(changes, "order_id").select(columns))
    existing = lake.around(latest).read(ORDERS)
    old_df, new_df = (
        df.select("order_id", F.struct(*columns).alias(name))
        for name, df in (("old", existing), ("new", latest))
    )
    matched = (
        skew_join(old_df, new_df, "order_id")
        .groupBy("order_id")
        .agg(
            F.every(F.col("old").eqNullSafe(F.col("new"))).alias("same"),
            F.count("*").alias("copies"),
            F.collect_set(F.array(month_key(f"old.{PURCHASED_AT}"))).alias(
                "old_months"
            ),
        )
    )
    comparison = materialize(latest.join(matched, "order_id", "left"))

    upserts = comparison.filter(
        ~(F.col("same") & (F.col("copies") == 1)).eqNullSafe(True)
    )
    old_months = F.coalesce(F.flatten("old_months"), F.array())
    if months := months_in(
        upserts, F.explode(F.array_append(old_months, month_key(PURCHASED_AT)))
    ):
        month_orders = lake.in_months(months).read(ORDERS)
        month_orders = (
            month_orders if None in months else month_orders.dropna(subset=PURCHASED_AT)
        )
        unchanged = anti_join(month_orders, upserts, "order_id")
        lake.replace_months(months, unchanged.union(upserts.select(columns)))

    action = (
        F.when(F.col("same"), "kept")
        .when(~F.col("same"), "updated")
        .otherwise("inserted")
    )
    return comparison.select("order_id", action.alias("merge_action"))


def merge_seller_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert the latest seller addresses into the seller dimension."""
    warehouse.replace(
        DIM_SELLER, upsert_seller_addresses(warehouse.read(DIM_SELLER), changes)
    )


def catch_up_reviews(lake: Lake, reviews: DataFrame) -> DataFrame:
    """Append missing source reviews for orders that are already in the lake.

    The nightly job ingests an order's reviews on its purchase date, before most are written.
    Returns the appended reviews, with the delay from purchase to answer as ``days_after_purchase``.
    """
    columns = get_column_names(REVIEWS)
    new_reviews = materialize(
        distinct_except(reviews.select(columns), lake.read(REVIEWS))
    )
    pruned_lake = lake.around(new_reviews)
    purchases = (
        semi_join(
            pruned_lake.read(ORDERS).select("order_id", PURCHASED_AT),
            new_reviews,
            "order_id",
        )
        .groupBy("order_id")
        .agg(F.min(PURCHASED_AT).alias(PURCHASED_AT))
    )
    delay = days_between(PURCHASED_AT, "review_answer_timestamp").alias(
        "days_after_purchase"
    )
    appended = materialize(
        skew_join(new_reviews, purchases, "order_id").select(*columns, delay)
    )
    pruned_lake.append(REVIEWS, appended)
    return appended


def compact_lake(lake: Lake) -> DataFrame:
    """Deduplicate every table and compact it into files of Spark's advisory partition size.

    Detail rows that arrived before their order are also moved to the order's month partition.
    Returns ``rows_before`` and ``rows_after`` by table, and for orders also by purchase month.
    """

    def count_rows(count_col: str) -> DataFrame:
        return union_all(
            df.groupBy(
                F.lit(name).alias("table_name"),
                (month_key(PURCHASED_AT) if name == ORDERS else F.lit(None)).alias(
                    MONTH
                ),
            ).agg(F.count("*").alias(count_col))
            for name, df in lake.snapshot().items()
        )

    def compact_table(name: str) -> None:
        df = reduce_duplicate_keys(
            lake.read(name), get_column_names(name), DataFrame.distinct
        )
        # The lake already rebalances the tables that it partitions by month.
        target.replace(
            name, df if name in (ORDERS, *ORDER_DETAILS) else df.hint("rebalance")
        )

    before = count_rows("rows_before")
    with tidy(lake.spark):
        target = lake.for_filing()
        run_concurrently(lake.spark, compact_table, LAKE_TABLES)
    lake.compact_index()
    return (
        union_all([before, count_rows("rows_after")])
        .groupBy("table_name", MONTH)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
    )


def restate_month(lake: Source, warehouse: Warehouse, month: str) -> None:
    """Rebuild the facts for one ``yyyy-MM`` month from deduplicated lake rows."""
    period = Period.parse(month)
    if month != period.first.isoformat()[:7]:
        raise ValueError(f"Expected a month as yyyy-MM, got {month!r}")
    tables = {
        name: df.distinct() for name, df in lake.slice(period, stored=True).items()
    }
    warehouse.replace_month(FACT_SALES, month, sales_facts(tables))
