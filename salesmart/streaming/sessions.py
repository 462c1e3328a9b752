"""Sessionization of each buyer's closely spaced orders, which could be shipped together."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import seconds_between, wall_clock
from salesmart.operators.joins import skew_join, semi_join
from salesmart.operators.rows import merge_by_id, union_all
from salesmart.schemas import BUYER_ID, CUSTOMERS, PURCHASED_AT
from salesmart.sources.months import Months, months_between
from salesmart.sources.tables import Source
from salesmart.streaming.job import StreamJob
from salesmart.streaming.tables import AppendTable, UpsertTable
from salesmart.workspace import materialize

SESSION_GAP = timedelta(minutes=30)
_BUCKET_ORIGIN = datetime(2000, 1, 1)
_SESSION_KEY = [BUYER_ID, "session_start"]


def with_session_start(purchases: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``session_start`` to each purchase. Inactivity longer than ``gap`` ends a session.

    Purchases are grouped into time buckets of width ``gap``, so a bucket never spans two sessions.
    The window that detects boundaries sees one row per bucket, which limits skew from busy buyers.
    """
    bucket = F.floor(
        seconds_between(wall_clock(_BUCKET_ORIGIN), PURCHASED_AT) / gap.total_seconds()
    )
    bucketed = purchases.withColumn("slot", bucket)
    bounds = bucketed.groupBy(BUYER_ID, "slot").agg(
        F.min(PURCHASED_AT).alias("first"), F.max(PURCHASED_AT).alias("last")
    )
    buyer_window = Window.partitionBy(BUYER_ID).orderBy("slot")
    within_gap = F.col("first") <= F.lag("last").over(buyer_window) + gap
    starts = bounds.withColumn(
        "opens", F.when(within_gap, None).otherwise(F.col("first"))
    ).select(BUYER_ID, "slot", F.max("opens").over(buyer_window).alias("session_start"))
    return skew_join(bucketed, starts, [BUYER_ID, "slot"]).drop("slot")


class BuyerSessions(StreamJob):
    """Incrementally updates ``sessions``, including open ones, as orders arrive.

    Each batch recomputes the sessions it affects, so a late order can merge two sessions. Only the
    month partitions around those sessions are read. ``source`` provides the customers and is
    re-read for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: Source,
        gap: timedelta = SESSION_GAP,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, root, interval)
        self.source = source
        self.gap = gap
        self.purchases = AppendTable(
            spark,
            f"{root}/purchases",
            f"{BUYER_ID} string, order_id string, {PURCHASED_AT} timestamp_ntz",
            time=PURCHASED_AT,
        )
        # A null session_end is a tombstone: no session currently starts at that time.
        self.starts = UpsertTable(
            spark,
            f"{root}/sessions",
            f"{BUYER_ID} string, session_start timestamp_ntz, session_end timestamp_ntz,"
            " orders bigint",
            time="session_start",
            key=_SESSION_KEY,
        )

    def start(self, orders: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of orders."""
        return self._start(
            orders.select("order_id", "customer_id", PURCHASED_AT).dropna()
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self._settled(batch_df.distinct())
        customers = self.source.read(CUSTOMERS).select("customer_id", BUYER_ID).dropna()
        buyers = merge_by_id(semi_join(customers, orders, "customer_id"))
        new_purchases = materialize(
            skew_join(orders, buyers, "customer_id").drop("customer_id")
        )

        purchases = self._sessions_around(new_purchases, batch_id)
        sessions = purchases.groupBy(_SESSION_KEY).agg(
            F.max(PURCHASED_AT).alias("session_end"),
            F.count_distinct("order_id").alias("orders"),
        )
        tombstones = purchases.filter(
            F.col(PURCHASED_AT) > F.col("session_start")
        ).select(BUYER_ID, PURCHASED_AT)
        self.starts.write(
            batch_id, union_all([sessions, tombstones.distinct().toDF(*_SESSION_KEY)])
        )
        self.purchases.write(batch_id, new_purchases)

    def sessions(self) -> DataFrame:
        """Return each session with its first and last purchase time and distinct order count."""
        return self.starts.read().dropna(subset="session_end")

    def _sessions_around(self, new_purchases: DataFrame, batch_id: int) -> DataFrame:
        """Return the purchases of affected sessions, reading more months until all are complete."""
        months = self._months_near(new_purchases)
        while True:
            prior = semi_join(
                self.purchases.read(batch_id, months), new_purchases, BUYER_ID
            )
            combined = union_all(
                [prior, new_purchases.withColumn("is_new", F.lit(True))]
            )
            sessionized = materialize(with_session_start(combined, self.gap))
            purchases = semi_join(
                sessionized, sessionized.filter("is_new"), _SESSION_KEY
            )
            if (required_months := self._months_near(purchases)) <= months:
                return purchases
            months |= required_months

    def _months_near(self, purchases: DataFrame) -> Months:
        return months_between(
            purchases, F.col(PURCHASED_AT) - self.gap, F.col(PURCHASED_AT) + self.gap
        )
