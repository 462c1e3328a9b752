"""The nightly ETL job and backfills for missed runs.

The job is stateless and never reads the system clock. Each stage chooses a full or incremental load
based on the stored data, so any failure can be recovered by rerunning the same date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_of
from salesmart.operators.rows import union_all
from salesmart.period import Period
from salesmart.plans.ingest import ingest
from salesmart.plans.load import load
from salesmart.schemas import ORDERS, PURCHASED_AT
from salesmart.sources.lake import Lake
from salesmart.sources.tables import Source
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.workspace import materialize


def run_nightly(
    source: Source,
    lake: Lake,
    warehouse: Warehouse,
    run_date: date,
    *,
    lookback_days: int = 0,
) -> None:
    """Load one day from the source into the lake and warehouse. The first run is a full load.

    A late-arriving order is missed unless it falls within a later run's lookback window. A lookback
    reads more of the source, but does not duplicate rows that are already stored.
    """
    _run(
        source,
        lake,
        warehouse,
        Period(run_date - timedelta(days=lookback_days), run_date),
    )


def backfill(
    source: Source, lake: Lake, warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Backfill an inclusive date range and return the orders, facts and sales added per day.

    The result matches nightly runs in date order, but tables are scanned once instead of per day.
    """
    period = Period(start_date, end_date)
    before = _daily_totals(lake, warehouse, period)
    _run(source, lake, warehouse, period)
    after = _daily_totals(lake, warehouse, period)
    return after.join(before, "run_date").select(
        "run_date",
        (after["orders"] - before["orders"]).alias("orders_added"),
        (after["facts"] - before["facts"]).alias("facts_added"),
        (after["sales"] - before["sales"]).cast("double").alias("sales_amount"),
    )


def _run(source: Source, lake: Lake, warehouse: Warehouse, period: Period) -> None:
    ingest(source, lake, period)
    load(lake, warehouse, period)


def _daily_totals(lake: Lake, warehouse: Warehouse, period: Period) -> DataFrame:
    """Snapshot the lake's order count and the fact table's row count and sales for each day."""
    measures = ("orders", "facts", "sales")
    days = F.explode(F.sequence(F.lit(period.first), F.lit(period.last))).alias(
        "run_date"
    )
    dfs = [
        lake.spark.range(1).select(days, *(F.lit(0).alias(name) for name in measures))
    ]
    if lake.has(ORDERS):
        orders = lake.orders_of_period(period)
        dfs.append(
            orders.select(
                day_of(PURCHASED_AT).alias("run_date"), F.lit(1).alias("orders")
            )
        )
    if warehouse.has(FACT_SALES):
        dfs.append(
            warehouse.read_period(FACT_SALES, period).select(
                day_of("date_id").alias("run_date"),
                F.lit(1).alias("facts"),
                F.col("sales_amount").cast("decimal(27,9)").alias("sales"),
            )
        )
    totals = [F.sum(name).alias(name) for name in measures]
    return materialize(union_all(dfs).groupBy("run_date").agg(*totals))
