"""Streaming jobs that build sales facts and hourly aggregates from order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import hour_start, month_key
from salesmart.functions.money import cents, from_cents
from salesmart.operators.joins import semi_join
from salesmart.operators.rows import union_all
from salesmart.operators.sieve import BloomFilter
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
from salesmart.sources.months import months_in
from salesmart.sources.tables import Source
from salesmart.sources.warehouse import FACT_SALES
from salesmart.star.conformed import dated_orders, with_customer
from salesmart.star.facts import FACT_INPUTS, sales_facts
from salesmart.streaming.job import StreamJob
from salesmart.streaming.tables import AppendTable, UpsertTable
from salesmart.workspace import run_concurrently, materialize


class SalesFactStream(StreamJob):
    """Appends sales facts for incoming items; ``source`` provides the other six tables.

    Each table is scanned with a Bloom filter on the batch's join keys. With a lake source, orders,
    payments and reviews are also pruned to the month partitions of the batch's orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: Source,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, root, interval)
        self.source = source
        self.facts = AppendTable(
            spark,
            f"{root}/{FACT_SALES}",
            "date_id timestamp_ntz, order_id string, product_id string, customer_id string,"
            " seller_id string, sales_amount double, freight_value double, total_amount double",
        )

    def start(self, items: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of items."""
        return self._start(items)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = {ITEMS: self._settled(batch_df.select(*FACT_INPUTS[ITEMS]))}
        source = self.source.around(tables[ITEMS])

        def build_filter(join_key: str, parent_table: str = ITEMS) -> BloomFilter:
            return BloomFilter.of(tables[parent_table], join_key).stored()

        filters = run_concurrently(
            self.spark, build_filter, ("order_id", "seller_id", "product_id")
        )
        for name in (ORDERS, PAYMENTS, REVIEWS, SELLERS, PRODUCTS):
            tables[name] = filters[LAKE_KEYS[name]].caught(source.read(name))
        tables[CUSTOMERS] = build_filter("customer_id", parent_table=ORDERS).caught(
            source.read(CUSTOMERS)
        )
        self.facts.write(batch_id, sales_facts(tables))


class HourlySales(StreamJob):
    """Maintains ``totals`` of items, orders and sales by purchase hour and customer state.

    ``source`` provides orders and customers and is re-read for every batch. An order is counted
    when its first item arrives and is recorded in ``counted``, so the aggregates need no ID sets.
    Each batch is pre-aggregated by order, so a bulk order joins as one row. Reads of ``counted``
    and ``totals`` are pruned to the purchase months of the batch's orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: Source,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, root, interval)
        self.source = source
        self.counted = AppendTable(
            spark,
            f"{root}/counted",
            "order_id string, hour_start timestamp_ntz",
            time="hour_start",
        )
        self.totals = UpsertTable(
            spark,
            f"{root}/totals",
            "hour_start timestamp_ntz, customer_state string,"
            " items bigint, orders bigint, sales_amount double",
            time="hour_start",
            key=["hour_start", "customer_state"],
        )

    def start(self, items: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of items."""
        return self._start(items.select("order_id", "price"))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self._sales_by_order(batch_df)
        months = months_in(sales, month_key("hour_start"))
        counted = semi_join(self.counted.read(batch_id, months), sales, "order_id")
        sales = sales.join(
            counted.select("order_id", F.lit(0).alias("orders")), "order_id", "left"
        )
        sales = materialize(sales.fillna({"orders": 1}))

        customers = self.source.read(CUSTOMERS).select("customer_id", "customer_state")
        deltas = with_customer(
            sales, semi_join(customers, sales, "customer_id"), "customer_state"
        )
        prior_totals = semi_join(
            self.totals.read(batch_id, months), sales, "hour_start"
        )
        totals = (
            union_all([prior_totals.withColumn("cents", cents("sales_amount")), deltas])
            .groupBy(*self.totals.key)
            .agg(
                F.sum("items").alias("items"),
                F.sum("orders").alias("orders"),
                from_cents(F.sum("cents")).alias("sales_amount"),
                F.count("order_id").alias("gains"),
            )
        )
        self.counted.write(batch_id, sales.filter(F.col("orders") > 0))
        self.totals.write(batch_id, totals.filter(F.col("gains") > 0))

    def _sales_by_order(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate ``items`` and ``cents`` per dated order in a batch, and add ``hour_start``."""
        measures = F.count("*").alias("items"), F.sum(cents("price")).alias("cents")
        sales = self._settled(batch_df.groupBy("order_id").agg(*measures))
        orders = (
            self.source.around(sales)
            .read(ORDERS)
            .select("order_id", "customer_id", PURCHASED_AT)
        )
        joined = sales.join(
            dated_orders(semi_join(orders, sales, "order_id")), "order_id"
        )
        return materialize(
            joined.withColumn("hour_start", hour_start(PURCHASED_AT)).drop(PURCHASED_AT)
        )
