"""Stream-stream join of orders and their reviews."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import wall_clock
from salesmart.operators.joins import semi_join, anti_join
from salesmart.operators.products import product_join
from salesmart.operators.rows import union_all
from salesmart.schemas import PURCHASED_AT
from salesmart.sources.months import months_between
from salesmart.streaming.job import StreamJob
from salesmart.streaming.tables import AppendTable
from salesmart.workspace import materialize

_ANSWERED_AT = "review_answer_timestamp"
_ORDER_SCHEMA = f"order_id string, {PURCHASED_AT} timestamp_ntz"
_REVIEW_SCHEMA = f"review_id string, review_score int, {_ANSWERED_AT} timestamp_ntz"


class OrderReviewJoin(StreamJob):
    """Joins each order row to the reviews answered within ``window`` of its purchase.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both
    sides are stored as tables, and a match is written as soon as both rows have arrived, in either
    order. Each batch reads only the month partitions within the join window of its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window: timedelta = timedelta(days=30),
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, root, interval)
        self.window = window
        self.orders = AppendTable(
            spark, f"{root}/orders", _ORDER_SCHEMA, time=PURCHASED_AT
        )
        self.reviews = AppendTable(
            spark,
            f"{root}/reviews",
            f"order_id string, {_REVIEW_SCHEMA}",
            time=_ANSWERED_AT,
        )
        self.pairs = AppendTable(
            spark, f"{root}/pairs", f"{_ORDER_SCHEMA}, {_REVIEW_SCHEMA}"
        )

    def start(self, orders: DataFrame, reviews: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of orders and a stream of reviews."""
        review_scores = reviews.select(
            "order_id", "review_id", "review_score", _ANSWERED_AT
        )
        combined = union_all([orders.select("order_id", PURCHASED_AT), review_scores])
        return self._start(combined.dropna(subset="order_id"))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self._settled(batch_df)
        orders = events.dropna(subset=PURCHASED_AT).select("order_id", PURCHASED_AT)
        reviews = events.dropna(subset=_ANSWERED_AT).drop(PURCHASED_AT)
        purchased_at = F.col(PURCHASED_AT)
        answered_at = F.col(_ANSWERED_AT)

        def read_matches(
            table: AppendTable, df: DataFrame, start: Column, end: Column
        ) -> DataFrame:
            candidates = table.read(batch_id, months_between(df, start, end))
            return materialize(semi_join(candidates, df, "order_id"))

        prior_orders = read_matches(
            self.orders, reviews, answered_at - self.window, answered_at
        )
        prior_reviews = read_matches(
            self.reviews, orders, purchased_at, purchased_at + self.window
        )
        pairs = [
            self._pair(orders, union_all([prior_reviews, reviews])),
            self._pair(prior_orders, reviews),
        ]
        # Write the pairs first so that readers never see a reviewed order as unreviewed.
        self.pairs.write(batch_id, union_all(pairs))
        self.orders.write(batch_id, orders)
        self.reviews.write(batch_id, reviews)

    def outcomes(self) -> DataFrame:
        """Return the left outer join so far, with null review columns for unmatched orders."""
        return union_all([self.pairs.read(), self._unpaired()])

    def unreviewed(self, now: datetime) -> DataFrame:
        """Return the order rows whose join window has expired without a review."""
        return self._unpaired().filter(
            F.col(PURCHASED_AT) < wall_clock(now - self.window)
        )

    def _unpaired(self) -> DataFrame:
        return anti_join(
            self.orders.read(), self.pairs.read(), ["order_id", PURCHASED_AT]
        )

    def _pair(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        in_window = F.col(_ANSWERED_AT).between(
            F.col(PURCHASED_AT), F.col(PURCHASED_AT) + self.window
        )
        return product_join([orders, reviews], "order_id", required=2).filter(in_window)
