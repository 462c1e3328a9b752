"""CLI commands that start or resume a streaming query and block until it terminates."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from salesmart.cli.arguments import Commands, get_source
from salesmart.schemas import ITEMS, ORDER_CHANGES, ORDERS, REVIEWS
from salesmart.sources.lake import Lake
from salesmart.sources.tables import Source
from salesmart.streaming.ingest import CsvIngestion, LateOrderRouter, OrderIngestion
from salesmart.streaming.job import csv_arrivals, parquet_arrivals
from salesmart.streaming.reviews import OrderReviewJoin
from salesmart.streaming.sales import HourlySales, SalesFactStream
from salesmart.streaming.sessions import BuyerSessions
from salesmart.streaming.status import OrderStatus, UnshippedAlerts

STREAMS = Commands()


@STREAMS.add("stream-orders", "stream", "lake")
def _orders(spark: SparkSession, args: Namespace) -> None:
    """Ingest incoming orders into the lake, writing each row once."""
    job = OrderIngestion(Lake(spark, args.lake), args.root, args.interval)
    job.start(parquet_arrivals(spark, args.inbox, ORDERS)).awaitTermination()


@STREAMS.add("stream-csv", "csv_table", "stream")
def _csv(spark: SparkSession, args: Namespace) -> None:
    """Ingest a table's CSV files as they arrive, and quarantine invalid records."""
    job = CsvIngestion(spark, args.root, args.name, args.interval)
    job.start(csv_arrivals(spark, args.inbox, args.name)).awaitTermination()


@STREAMS.add("stream-late-orders", "stream", "grace")
def _late_orders(spark: SparkSession, args: Namespace) -> None:
    """Close each purchase date after a grace period, and route late-arriving orders separately."""
    job = LateOrderRouter(spark, args.root, args.grace_days, args.interval)
    job.start(parquet_arrivals(spark, args.inbox, ORDERS)).awaitTermination()


@STREAMS.add("stream-facts", "stream", "source", "from_lake")
def _facts(spark: SparkSession, args: Namespace) -> None:
    """Append sales fact rows for incoming order items."""
    job = SalesFactStream(
        spark, args.root, _get_table_source(spark, args), args.interval
    )
    job.start(parquet_arrivals(spark, args.inbox, ITEMS)).awaitTermination()


@STREAMS.add("stream-hourly-sales", "stream", "source", "from_lake")
def _hourly_sales(spark: SparkSession, args: Namespace) -> None:
    """Aggregate incoming order items into sales totals by hour and customer state."""
    job = HourlySales(spark, args.root, _get_table_source(spark, args), args.interval)
    job.start(parquet_arrivals(spark, args.inbox, ITEMS)).awaitTermination()


@STREAMS.add("stream-sessions", "stream", "source", "from_lake")
def _sessions(spark: SparkSession, args: Namespace) -> None:
    """Group incoming orders into shopping sessions per buyer."""
    job = BuyerSessions(
        spark, args.root, _get_table_source(spark, args), interval=args.interval
    )
    job.start(parquet_arrivals(spark, args.inbox, ORDERS)).awaitTermination()


@STREAMS.add("stream-statuses", "stream")
def _statuses(spark: SparkSession, args: Namespace) -> None:
    """Track each order's current status from incoming change events."""
    job = OrderStatus(spark, args.root, args.interval)
    job.start(parquet_arrivals(spark, args.inbox, ORDER_CHANGES)).awaitTermination()


@STREAMS.add("stream-alerts", "stream")
def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on approved orders whose status does not advance before the deadline."""
    job = UnshippedAlerts(spark, args.root, interval=args.interval)
    job.start(parquet_arrivals(spark, args.inbox, ORDER_CHANGES)).awaitTermination()


@STREAMS.add("stream-reviews", "stream", "reviews")
def _reviews(spark: SparkSession, args: Namespace) -> None:
    """Join the order stream with the review stream."""
    job = OrderReviewJoin(spark, args.root, interval=args.interval)
    reviews_df = parquet_arrivals(spark, args.review_inbox, REVIEWS)
    job.start(
        parquet_arrivals(spark, args.inbox, ORDERS), reviews_df
    ).awaitTermination()


def _get_table_source(spark: SparkSession, args: Namespace) -> Source:
    return Lake(spark, args.source) if args.from_lake else get_source(spark, args)
