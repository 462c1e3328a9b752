"""Streaming ingestion of orders into the lake and of CSV records into typed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import day_of, days_between, month_key, wall_clock
from salesmart.landing.records import (
    get_accepted_rows,
    validate_records,
    get_rejected_records,
)
from salesmart.operators.joins import anti_join_batch
from salesmart.operators.rows import global_aggregate, union_all
from salesmart.schemas import ORDERS, PURCHASED_AT, SCHEMAS
from salesmart.sources.lake import Lake
from salesmart.sources.months import months_in
from salesmart.streaming.job import StreamJob
from salesmart.streaming.tables import AppendTable, EventTimeTracker
from salesmart.workspace import materialize

# Event time advances to a day only when recent orders on or after it exceed this count and share.
_SUSPECT_ORDERS = 2
_SUSPECT_SHARE = 0.05
# Order counts carried over from earlier batches are scaled down to at most this total.
_MAX_TRACKED_ORDERS = 100


class OrderIngestion(StreamJob):
    """Appends incoming order rows to the lake, skipping exact duplicates.

    Rows are deduplicated against the lake itself, so there is no time limit and no streaming state.
    Duplicates share a purchase month, so only the batch's month partitions are read.
    """

    def __init__(self, lake: Lake, root: str, interval: str | None = None) -> None:
        super().__init__(lake.spark, root, interval)
        self.lake = lake

    def start(self, orders: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of orders."""
        return self._start(orders)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        df = self._settled(batch_df.distinct())
        if self.lake.has(ORDERS):
            existing = self.lake.in_months(months_in(df, month_key(PURCHASED_AT))).read(
                ORDERS
            )
            df = materialize(
                anti_join_batch(df, existing, df.columns, match_nulls=True)
            )
        self.lake.append(ORDERS, df)


class CsvIngestion(StreamJob):
    """Validates a table's incoming CSV records and routes them to ``accepted`` or ``quarantine``."""

    def __init__(
        self, spark: SparkSession, root: str, table: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, root, interval)
        self.table = table
        self.accepted = AppendTable(spark, f"{root}/{table}", SCHEMAS[table].toDDL())
        self.quarantine = AppendTable(
            spark,
            f"{root}/quarantine",
            "file_name string, table_name string, record string, reason string, bad_column string",
        )

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of CSV records."""
        return self._start(validate_records(records))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = self._settled(batch_df)
        self.quarantine.write(batch_id, get_rejected_records(validated))
        self.accepted.write(batch_id, get_accepted_rows(validated, self.table))


class LateOrderRouter(StreamJob):
    """Closes each purchase day after a grace period and diverts late orders for backfill.

    A day is closed once earlier batches have advanced event time more than ``grace_days`` past it.
    Its rows in ``on_time`` are then final. Late rows go to ``diverted``, as do rows with a null
    purchase timestamp.

    Event time is the latest day with enough recent orders on or after it, so a few mistyped years
    cannot close days prematurely; those rows are accepted under their future date. Event time
    depends only on the data, so replays are deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_days: int = 2,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, root, interval)
        self.grace_days = grace_days
        schema = SCHEMAS[ORDERS].toDDL()
        self.on_time = AppendTable(spark, f"{root}/on_time", schema)
        self.diverted = AppendTable(
            spark, f"{root}/diverted", f"{schema}, reason string"
        )
        self.clock = EventTimeTracker(spark, f"{root}/clock")
        self.recent = AppendTable(
            spark, f"{root}/recent", "batch bigint, day date, orders double"
        )

    def start(self, orders: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of orders."""
        return self._start(orders)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        df = self._settled(batch_df)
        event_time, _ = self.clock.advance(
            batch_id, self._trusted_days(df, batch_id), "midnight"
        )
        is_closed = self._is_closed(PURCHASED_AT, event_time)
        reason = F.when(F.isnull(PURCHASED_AT), "undated").when(is_closed, "day_closed")
        routed = df.withColumn("reason", reason)
        self.diverted.write(batch_id, routed.filter(F.isnotnull("reason")))
        self.on_time.write(batch_id, routed.filter(F.isnull("reason")))

    def days(self) -> DataFrame:
        """Return on-time and diverted row counts per purchase day, and whether it is closed."""
        df = union_all([self.on_time.read(), self.diverted.read()])
        counts = df.groupBy(day_of(PURCHASED_AT).alias("purchase_date")).agg(
            F.count_if(F.isnull("reason")).alias("on_time_rows"),
            F.count("reason").alias("diverted_rows"),
        )
        return counts.withColumn(
            "is_closed", self._is_closed("purchase_date", self.clock.read())
        )

    def _trusted_days(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Update the recent daily order counts and return the days that exceed both thresholds."""
        by_day = df.dropna(subset=PURCHASED_AT).groupBy(
            day_of(PURCHASED_AT).alias("day")
        )
        incoming = by_day.agg(F.count_distinct("order_id").alias("orders"))
        prior = self.recent.read(before=batch_id).filter(F.col("batch") == batch_id - 1)
        decay = _MAX_TRACKED_ORDERS / F.greatest(
            F.sum("orders"), F.lit(_MAX_TRACKED_ORDERS)
        )
        prior = prior.withColumn(
            "orders", F.col("orders") * global_aggregate(prior, decay)
        )
        recent = (
            union_all([incoming, prior])
            .groupBy("day")
            .agg(F.sum("orders").alias("orders"))
        )
        self.recent.write(batch_id, recent.withColumn("batch", F.lit(batch_id)))

        # There is one row per day, so this single-partition window stays small.
        recent = self.recent.read().filter(F.col("batch") == batch_id)
        batch_window = Window.partitionBy("batch")
        running_total = F.sum("orders").over(batch_window.orderBy(F.desc("day")))
        share = running_total / F.nullif(F.sum("orders").over(batch_window), F.lit(0))
        exceeds_thresholds = (running_total > _SUSPECT_ORDERS) & (
            share > _SUSPECT_SHARE
        )
        day_start = F.when(exceeds_thresholds, F.col("day").cast("timestamp_ntz"))
        return recent.select(day_start.alias("midnight"))

    def _is_closed(self, date_col: str, event_time: datetime) -> Column:
        return days_between(date_col, wall_clock(event_time)) > self.grace_days
