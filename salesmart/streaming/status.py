"""Streaming jobs over the order change log, which has duplicate and out-of-order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import wall_clock
from salesmart.functions.text import label
from salesmart.operators.joins import anti_join
from salesmart.operators.rows import union_all
from salesmart.schemas import DELIVERED
from salesmart.streaming.job import StreamJob
from salesmart.streaming.tables import EventTimeTracker, UpsertTable

RESOLVING_STATUSES = ("shipped", "delivered", "canceled", "unavailable")


class OrderStatus(StreamJob):
    """Upserts each order's latest status into ``statuses``; an older change never overwrites it."""

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, root, interval)
        self.statuses = UpsertTable(
            spark,
            f"{root}/statuses",
            f"order_id string, order_status string, {DELIVERED} timestamp_ntz,"
            " first_changed_at timestamp_ntz, last_changed_at timestamp_ntz, changes bigint",
            key=["order_id"],
        )

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of order changes."""
        statuses = (
            changes.dropna(subset="order_id")
            .dropDuplicates(["change_id"])
            .groupBy("order_id")
            .agg(
                F.max(
                    F.struct("changed_at", "change_id", "order_status", DELIVERED)
                ).alias("last"),
                F.min("changed_at").alias("first_changed_at"),
                F.max("changed_at").alias("last_changed_at"),
                F.count("*").alias("changes"),
            )
        )
        return self._start(statuses.select("*", "last.*"), "update")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.write(batch_id, batch_df)


class UnshippedAlerts(StreamJob):
    """Raises an alert for an order that is not resolved within ``allowance`` of its approval.

    Event time is the maximum ``changed_at`` across all orders, so an order with no further changes
    is still flagged. The alert is retracted if a late event shows the order was resolved on time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        allowance: timedelta = timedelta(days=5),
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, root, interval)
        self.allowance = allowance
        self.clock = EventTimeTracker(spark, f"{root}/clock")
        self.watched = UpsertTable(
            spark,
            f"{root}/watched",
            "order_id string, approved_at timestamp_ntz, deadline timestamp_ntz,"
            " resolved_at timestamp_ntz, is_raised boolean",
            key=["order_id"],
        )

    def start(self, changes: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of order changes."""
        status = label("order_status")
        changed_at = F.col("changed_at")
        orders = changes.groupBy("order_id").agg(
            F.min(F.when(status == "approved", changed_at)).alias("approved_at"),
            F.min(F.when(status.isin(*RESOLVING_STATUSES), changed_at)).alias(
                "resolved_at"
            ),
            F.max(changed_at).alias("last_changed_at"),
        )
        deadline = F.col("approved_at") + self.allowance
        return self._start(orders.withColumn("deadline", deadline), "update")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        changed = self._settled(batch_df)
        prior_time, now = map(
            wall_clock, self.clock.advance(batch_id, changed, "last_changed_at")
        )
        deadline = F.col("deadline")
        is_overdue = (deadline < now) & (
            F.isnull("resolved_at") | (F.col("resolved_at") > deadline)
        )
        newly_overdue = self.watched.find(
            is_overdue & (deadline >= prior_time), before=batch_id
        )
        updates = [
            changed.dropna(subset=["order_id", "approved_at"]),
            anti_join(newly_overdue, changed, "order_id"),
        ]
        self.watched.write(
            batch_id, union_all(updates).withColumn("is_raised", is_overdue)
        )

    def alerts(self) -> DataFrame:
        """Return the active alerts."""
        return self.watched.find(F.col("is_raised")).drop("is_raised")
