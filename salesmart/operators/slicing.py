"""Extract a subset of orders and all their related rows from the seven tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_of
from salesmart.operators.joins import skew_join, semi_join
from salesmart.operators.rows import distinct_except, union_all
from salesmart.operators.sieve import bloom_anti_join, bloom_prefilter
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    LAKE_KEYS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
)
from salesmart.workspace import run_concurrently, materialize

Tables = Mapping[str, DataFrame]

# Maps each table to the tables reachable through its join keys, starting from orders.
RELATED_TABLES = {
    ORDERS: (ITEMS, PAYMENTS, REVIEWS, CUSTOMERS),
    ITEMS: (SELLERS, PRODUCTS),
}


def slice_orders(
    tables: Tables, condition: Column, *, stored: bool = False, large: bool = False
) -> Tables:
    """Return the orders matching ``condition`` and their related rows in the other six tables.

    Ids must match exactly and nulls never match. Duplicates are preserved, with no join fan-out.
    Orders and items are read once and materialized in the shared folder, since they filter the other
    tables. ``stored`` materializes those too, for jobs that reuse them or whose source may change.
    Otherwise, a ``large`` slice (one covering most orders) materializes only the excluded keys.
    """
    if large and not stored:
        return _build_large_slice(tables, tables[ORDERS].filter(condition))
    return fetch_order_slice(
        tables[ORDERS].filter(condition), lambda name, _: tables[name], stored
    )


def fetch_order_slice(
    orders: DataFrame, fetch: Callable[[str, DataFrame], DataFrame], stored: bool
) -> Tables:
    """Like ``slice_orders``; ``fetch`` must return at least a table's rows matching its parent."""

    def maybe_materialize(name: str, df: DataFrame) -> DataFrame:
        should_materialize = stored or name in RELATED_TABLES
        return (
            materialize(df.hint("rebalance"), compact=True)
            if should_materialize
            else df
        )

    def fetch_related(parent: DataFrame, name: str) -> DataFrame:
        key = LAKE_KEYS[name]
        return maybe_materialize(
            name,
            semi_join(bloom_prefilter(fetch(name, parent), parent, key), parent, key),
        )

    sliced = {ORDERS: maybe_materialize(ORDERS, orders)}
    for parent, names in RELATED_TABLES.items():
        sliced |= run_concurrently(
            orders.sparkSession, partial(fetch_related, sliced[parent]), names
        )
    return sliced


def _build_large_slice(tables: Tables, orders: DataFrame) -> Tables:
    def find_unmatched_keys(parent: str, key: str) -> DataFrame:
        """Find the key values missing from the parent, once for all tables sharing that key."""
        table_names = (
            name for name in RELATED_TABLES[parent] if LAKE_KEYS[name] == key
        )
        values = union_all(tables[name].select(key) for name in table_names)
        return materialize(
            distinct_except(values, sliced[parent].dropna(subset=key)), compact=True
        )

    sliced = {ORDERS: orders}
    for parent, names in RELATED_TABLES.items():
        keys = {name: LAKE_KEYS[name] for name in names}
        unmatched = run_concurrently(
            orders.sparkSession,
            partial(find_unmatched_keys, parent),
            set(keys.values()),
        )
        for name, key in keys.items():
            sliced[name] = bloom_anti_join(tables[name], unmatched[key], key)
    return sliced


def first_day_rows(orders: DataFrame) -> DataFrame:
    """Return the rows from each order id's earliest purchase date.

    These are the rows that daily loads in date order would keep. Null is treated as a regular id.
    """
    dated = orders.withColumn("_day", day_of(PURCHASED_AT))
    first_days = dated.groupBy("order_id").agg(F.min("_day").alias("_day"))
    earliest = skew_join(
        dated, first_days, ["order_id", "_day"], "left_semi", match_nulls=True
    )
    return earliest.drop("_day")
