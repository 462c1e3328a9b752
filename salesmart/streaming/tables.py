"""Idempotent Parquet sinks that give exactly-once results when Spark replays a batch."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.files import VersionedFolder, children, get_compressed_writer
from salesmart.functions.dates import wall_clock
from salesmart.operators.joins import skew_join, semi_join
from salesmart.schemas import MONTH
from salesmart.sources.months import (
    Months,
    partition_by_month,
    list_month_partitions,
    prune_partitions,
)

_BATCH = "_batch"
_BATCH_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one folder per batch. A replay supersedes the earlier attempt.

    Every ``compact_every`` folders are compacted into one, and compacted folders are merged the
    same way. This tiered compaction keeps read and write amplification low. If a ``time`` column is
    set, each folder is partitioned by its month.
    """

    spark: SparkSession
    root: str
    schema: str
    compact_every: int = 32
    time: str | None = None

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError(f"Cannot compact {self.compact_every} folders into one")

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch atomically, and compact earlier batches when due."""
        df = df.withColumn(_BATCH, F.lit(batch_id)).to(self._stored_schema)
        self._store(batch_id, batch_id, df)
        span = 1
        while batch_id and batch_id % (span * self.compact_every) == 0:
            span *= self.compact_every
        if span > 1:
            # Compact only earlier batches, since the current one may still be replayed.
            committed = self._current(
                self._scan(before=batch_id, since=batch_id - span)
            )
            self._store(batch_id - span, batch_id - 1, committed.hint("rebalance"))

    def read(
        self, before: int | None = None, months: Months | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``, as replays require.

        If ``months`` is given, other month partitions are pruned.
        """
        return self._current(self._scan(before, months=months)).drop(_BATCH)

    def _current(self, df: DataFrame) -> DataFrame:
        return df

    @property
    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, {_BATCH} bigint")

    def _folder(self, first_id: int, last_id: int) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.root}/batches-{first_id:09d}-{last_id:09d}"
        )

    def _store(self, first_id: int, last_id: int, df: DataFrame) -> None:
        with self._folder(first_id, last_id).new_version() as path:
            if self.time:
                get_compressed_writer(partition_by_month(df, self.time)).partitionBy(
                    MONTH
                ).parquet(path)
            else:
                get_compressed_writer(df).parquet(path)

    def _scan(
        self, before: int | None, since: int = 0, months: Months | None = None
    ) -> DataFrame:
        """Read a batch range, choosing the most compacted committed folders, newest first."""
        matches = filter(
            None, map(_BATCH_FOLDER_PATTERN.fullmatch, children(self.spark, self.root))
        )
        batch_ranges = [(int(match[1]), int(match[2])) for match in matches]
        paths = []
        for first_id, last_id in sorted(
            batch_ranges, key=lambda bounds: (-bounds[1], bounds[0])
        ):
            in_range = first_id >= since and (before is None or last_id < before)
            if in_range and (path := self._folder(first_id, last_id).current()):
                paths += (
                    prune_partitions(list_month_partitions(self.spark, path), months)
                    if self.time
                    else [path]
                )
                before = first_id
        return self.spark.read.schema(self._stored_schema).parquet(*paths)


@dataclass(frozen=True, kw_only=True)
class UpsertTable(AppendTable):
    """A merge-on-read table in which a batch's rows replace earlier rows with the same ``key``.

    Each batch writes only changed keys; superseded rows are filtered out on read. The key must
    include the ``time`` column if one is set.
    """

    key: Sequence[str]

    def find(self, condition: Column, before: int | None = None) -> DataFrame:
        """Return the current rows matching a selective condition, without shuffling other keys."""
        df = self._scan(before)
        versions = semi_join(df, df.filter(condition), self.key, match_nulls=True)
        return self._current(versions).filter(condition).drop(_BATCH)

    def _current(self, df: DataFrame) -> DataFrame:
        latest_batches = df.groupBy(*self.key).agg(F.max(_BATCH).alias(_BATCH))
        return skew_join(
            df, latest_batches, [*self.key, _BATCH], "left_semi", match_nulls=True
        )


class EventTimeTracker:
    """Tracks a stream's maximum event time and persists it for each batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._readings = AppendTable(
            spark, root, "time timestamp_ntz", compact_every=50
        )

    def read(self, before: int | None = None) -> datetime:
        """Return the maximum event time so far or before a batch, or ``datetime.min`` if none."""
        return self._readings.read(before).agg(F.max("time")).first()[0] or datetime.min

    def advance(
        self, batch_id: int, df: DataFrame, time_col: str
    ) -> tuple[datetime, datetime]:
        """Update the maximum event time from a batch and return its prior and new values."""
        prior_time = self.read(before=batch_id)
        new_time = max(prior_time, df.agg(F.max(time_col)).first()[0] or prior_time)
        single_row = self._readings.spark.range(0, 1, numPartitions=1)
        self._readings.write(
            batch_id, single_row.select(wall_clock(new_time).alias("time"))
        )
        return prior_time, new_time
