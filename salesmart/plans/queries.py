"""Run load and maintenance jobs from a folder of Parquet tables into a new lake or warehouse.

The lake and warehouse are created in the shared folder, and the result is read back from them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.defaults import RUN_DATE, RUN_MONTH
from salesmart.functions.dates import month_key
from salesmart.functions.money import money_sum
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import union_all
from salesmart.period import Period
from salesmart.plans import upkeep
from salesmart.plans.curate import CuratedLayer
from salesmart.plans.ingest import ingest
from salesmart.plans.load import build_warehouse
from salesmart.plans.nightly import run_nightly
from salesmart.schemas import MONTH, ORDER_CHANGES, ORDERS, SELLER_CHANGES, SELLERS
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetSource, read_tables
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.star.dimensions import DIM_SELLER, seller_dimension
from salesmart.star.facts import sales_facts
from salesmart.workspace import materialize, new_folder_path


def etl_first_run(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly job on an empty lake and warehouse, and return the sales fact table."""
    warehouse = Warehouse.scratch(spark)
    run_nightly(
        ParquetSource(spark, input_dir), Lake.scratch(spark), warehouse, run_date
    )
    return warehouse.read(FACT_SALES)


def lake_curated_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the curated layer, and count retained and quarantined rows by key and outcome."""
    layer = CuratedLayer(spark, new_folder_path(spark, "curated"))
    layer.build(ParquetSource(spark, input_dir))
    return layer.outcomes()


def dim_seller_merge_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the seller dimension, merge the change log into it, and return the updated table."""
    sellers, changes = read_tables(spark, input_dir, SELLERS, SELLER_CHANGES)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(DIM_SELLER, seller_dimension(sellers))
    upkeep.merge_seller_changes(warehouse, changes)
    return warehouse.read(DIM_SELLER)


def orders_merge_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the orders, merge their change log, and return them with their ``merge_action``."""
    orders, changes = read_tables(spark, input_dir, ORDERS, ORDER_CHANGES)
    lake = Lake.scratch(spark)
    lake.append(ORDERS, orders)
    actions = upkeep.merge_order_changes(lake, changes)
    merged = skew_join(lake.read(ORDERS), actions, "order_id", "left")
    return merged.fillna({"merge_action": "kept"})


def fact_month_restatement(
    spark: SparkSession, input_dir: str, month: str = RUN_MONTH
) -> DataFrame:
    """Write the fact table, restate one month, and return monthly totals before and after."""
    source = ParquetSource(spark, input_dir)
    warehouse = Warehouse.scratch(spark)

    def aggregate_by_month(suffix: str) -> DataFrame:
        by_month = warehouse.read(FACT_SALES).groupBy(month_key("date_id").alias(MONTH))
        row_count = F.count("*")
        sales = money_sum("sales_amount")
        return by_month.agg(
            row_count.alias(f"rows_{suffix}"), sales.alias(f"sales_{suffix}")
        )

    warehouse.replace(FACT_SALES, sales_facts(source.snapshot()))
    before = materialize(aggregate_by_month("before"))
    upkeep.restate_month(source, warehouse, month)
    measures = ("rows_before", "rows_after", "sales_before", "sales_after")
    combined = union_all([before, aggregate_by_month("after")]).fillna(0)
    return combined.groupBy(MONTH).agg(*(F.sum(name).alias(name) for name in measures))
