"""Ingest source tables into the lake.

Each lake table receives only rows whose key it does not already contain. Runs are therefore
idempotent, and a run that fails between two tables can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import semi_join_batch, anti_join
from salesmart.operators.rows import distinct_except
from salesmart.operators.sieve import bloom_semi_join, bloom_prefilter
from salesmart.operators.slicing import RELATED_TABLES, first_day_rows
from salesmart.period import Period
from salesmart.schemas import ITEMS, LAKE_KEYS, LAKE_TABLES, ORDERS
from salesmart.sources.lake import ORDER_DETAILS, Lake
from salesmart.sources.tables import Source
from salesmart.workspace import run_concurrently, materialize, tidy

log = logging.getLogger(__name__)

# These load concurrently. Detail tables load after orders, as they are partitioned by order month.
_INDEPENDENT_TABLES = [name for name in LAKE_TABLES if name not in ORDER_DETAILS]


def ingest(source: Source, lake: Lake, period: Period) -> None:
    """Load a period's orders and related rows, or a full snapshot if any lake table is missing."""
    with tidy(lake.spark):
        if lake.is_complete():
            ingest_period(source, lake, period)
        else:
            ingest_snapshot(source, lake)


def ingest_snapshot(source: Source, lake: Lake) -> None:
    """Load missing tables in full, and append rows with new keys to existing tables."""
    log.info("Taking a full snapshot into %s", lake.root)

    def load_table(target: Lake, name: str) -> None:
        df, key = source.read(name), LAKE_KEYS[name]
        if lake.has(name):
            new_keys = distinct_except(df.select(key), lake.read(name))
            df = bloom_semi_join(df, materialize(new_keys, compact=True), key)
            df = (
                materialize(df, compact=True)
                if name == ORDERS
                else df.hint("rebalance")
            )
        target.append(name, df)
        if name == ORDERS:
            run_concurrently(
                lake.spark, partial(load_table, lake.for_filing()), ORDER_DETAILS
            )

    with tidy(lake.spark):
        run_concurrently(lake.spark, partial(load_table, lake), _INDEPENDENT_TABLES)


def ingest_period(source: Source, lake: Lake, period: Period) -> None:
    """Load a period in one pass, with the same result as loading each day in sequence.

    For orders and their details, only the month partitions containing the period's ids are read.
    """
    batch = source.slice(period)
    if batch[ORDERS].isEmpty():
        log.info(
            "No orders from %s through %s; nothing to land", period.first, period.last
        )
        return
    log.info("Landing %s through %s in %s", period.first, period.last, lake.root)

    def get_new_rows(pruned_lake: Lake, name: str) -> DataFrame | None:
        df, key = batch[name], LAKE_KEYS[name]
        if name == ORDERS and period.first < period.last:
            df = first_day_rows(df)
        # Null counts as a single id but maps to no month partition; the scan stops at the first hit.
        if name == ORDERS and _has_null_id(df) and _has_null_id(lake.read(ORDERS)):
            df = df.dropna(subset=key)
        parent = batch[ITEMS if name in RELATED_TABLES[ITEMS] else ORDERS]
        existing = semi_join_batch(
            bloom_prefilter(pruned_lake.read(name), parent, key), parent, key
        )
        df = materialize(anti_join(df, existing, key).hint("rebalance"), compact=True)
        return None if df.isEmpty() else df

    def load_table(name: str) -> None:
        pruned_lake = lake.around(batch[ORDERS]) if name == ORDERS else lake
        details = ORDER_DETAILS if name == ORDERS else ()
        new_rows = run_concurrently(
            lake.spark, partial(get_new_rows, pruned_lake), (name, *details)
        )

        def append_new_rows(table: str) -> None:
            if new_rows[table] is not None:
                pruned_lake.append(table, new_rows[table])

        append_new_rows(name)
        run_concurrently(lake.spark, append_new_rows, details)

    run_concurrently(lake.spark, load_table, _INDEPENDENT_TABLES)


def _has_null_id(orders: DataFrame) -> bool:
    return not orders.filter(F.isnull("order_id")).isEmpty()
