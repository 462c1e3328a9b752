"""Load the warehouse from the lake.

Dimensions are always written before the fact table, so an interrupted run never leaves a fact
without its customer, seller and product, and the fact table exists only after a full build.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesmart.operators.joins import anti_join_batch
from salesmart.operators.sieve import bloom_prefilter
from salesmart.operators.slicing import first_day_rows, slice_orders
from salesmart.period import Period
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
)
from salesmart.sources.tables import Source
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.star.dimensions import DIMENSIONS
from salesmart.star.facts import FACT_INPUTS, filter_orders_with_facts, sales_facts
from salesmart.star.schema import FACT_JOIN_KEYS
from salesmart.workspace import run_concurrently, materialize, tidy

log = logging.getLogger(__name__)

WAREHOUSE_KEYS = {name: dimension.key for name, dimension in DIMENSIONS.items()} | {
    FACT_SALES: "order_id"
}


def load(lake: Source, warehouse: Warehouse, period: Period) -> None:
    """Load a period incrementally, or run a full build if the fact table does not exist yet."""
    if warehouse.settle(FACT_SALES):
        with tidy(warehouse.spark):
            load_period(lake, warehouse, period)
    else:
        build_warehouse(lake, warehouse)


def build_warehouse(lake: Source, warehouse: Warehouse) -> None:
    """Create or replace the four dimensions and the sales fact table from the entire lake."""
    log.info("Building database %s from the whole lake", warehouse.database)
    tables = lake.snapshot()

    def rebuild_dimension(name: str) -> None:
        dimension = DIMENSIONS[name]
        warehouse.replace(name, dimension.build(tables[dimension.source_table]))

    facts = _write_dimensions_and_prepare_facts(
        warehouse, rebuild_dimension, lambda: sales_facts(tables)
    )
    warehouse.replace(FACT_SALES, facts)


def load_period(lake: Source, warehouse: Warehouse, period: Period) -> None:
    """Insert a period's new dimension keys, then append facts for its orders that have none yet.

    The load is insert-only and idempotent, and produces the same facts as loading each day in
    order. If the lake can identify the months that contain the period's ids, reads of the lake and
    the fact table are pruned to those months.

    A single-day load adds no timestamps to ``dim_date`` for a date that already exists. A longer
    period is a lookback or backfill for late-arriving orders, so it adds every missing timestamp.
    """
    lake, is_range = (
        lake.around(lake.orders_of_period(period)),
        period.first < period.last,
    )
    tables = dict(lake.narrowed(period))
    for name in (ORDERS, ITEMS, PAYMENTS, REVIEWS):
        tables[name] = tables[name].select(*FACT_INPUTS[name])
    batch = dict(slice_orders(tables, period.contains(PURCHASED_AT)))
    if batch[ORDERS].isEmpty():
        log.info(
            "No orders from %s through %s; nothing to load", period.first, period.last
        )
        return
    log.info(
        "Loading %s through %s into %s", period.first, period.last, warehouse.database
    )

    def materialize_table(name: str) -> DataFrame:
        return materialize(batch[name].hint("rebalance"))

    def load_dimension(name: str) -> None:
        dimension = DIMENSIONS[name]
        dim_df = dimension.build(batch[dimension.source_table])
        key = FACT_JOIN_KEYS[name][1] if is_range else dimension.key
        warehouse.insert_new(name, dim_df, key, match_nulls=True)

    def build_new_facts() -> DataFrame | None:
        existing_facts = bloom_prefilter(
            warehouse.read(FACT_SALES, lake.months), batch[ORDERS], "order_id"
        )
        orders = anti_join_batch(batch[ORDERS], existing_facts, "order_id")
        orders = filter_orders_with_facts({**batch, ORDERS: orders})
        orders = materialize(first_day_rows(orders) if is_range else orders)
        return None if orders.isEmpty() else sales_facts({**batch, ORDERS: orders})

    batch |= run_concurrently(
        warehouse.spark, materialize_table, (CUSTOMERS, SELLERS, PRODUCTS)
    )
    if (
        facts := _write_dimensions_and_prepare_facts(
            warehouse, load_dimension, build_new_facts
        )
    ) is not None:
        warehouse.append(FACT_SALES, facts)


def _write_dimensions_and_prepare_facts(
    warehouse: Warehouse,
    write_dimension: Callable[[str], None],
    prepare_facts: Callable[[], DataFrame | None],
) -> DataFrame | None:
    """Write all dimensions and prepare the facts concurrently. The caller writes the facts."""

    def process_table(name: str) -> DataFrame | None:
        return prepare_facts() if name == FACT_SALES else write_dimension(name)

    return run_concurrently(warehouse.spark, process_table, WAREHOUSE_KEYS)[FACT_SALES]
