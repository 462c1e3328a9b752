"""Helpers for tables partitioned by month, so that a job reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.files import children
from salesmart.functions import ColumnOrName
from salesmart.functions.dates import month_key, month_start
from salesmart.schemas import MONTH

# A set of yyyy-MM values, with None for a null month. Its size is bounded by the date range.
Months = frozenset[str | None]

# The partition value that directory names and the catalog use for a null month.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_PARTITION_PREFIX = f"{MONTH}="
_NULL_PARTITION_DIR = f"{_PARTITION_PREFIX}{NULL_PARTITION_VALUE}"


def partition_by_month(df: DataFrame, time_col: str) -> DataFrame:
    """Derive ``purchase_month`` from ``time_col`` and rebalance for a write partitioned by it."""
    return rebalance_by_month(df.withColumn(MONTH, month_key(time_col)), time_col)


def rebalance_by_month(df: DataFrame, sort_col: str) -> DataFrame:
    """Rebalance by month so that small months get one file and large ones span many tasks."""
    return df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, sort_col)


def months_in(df: DataFrame, month_col: ColumnOrName) -> Months:
    """Collect the distinct values of a month expression."""
    return frozenset(value for [value] in df.select(month_col).distinct().collect())


def months_between(df: DataFrame, start: Column, end: Column) -> Months:
    """Collect the months that overlap any row's range from ``start`` to ``end``, inclusive."""
    starts = F.sequence(
        month_start(start), month_start(end), F.make_ym_interval(months=F.lit(1))
    )
    return months_in(df.select(F.explode(starts).alias("first")), month_key("first"))


def list_month_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the month partition directories under a path, or the path itself if unpartitioned."""
    names = children(spark, path)
    if any(name.startswith("part-") for name in names):
        return [path]
    return [f"{path}/{name}" for name in names if name.startswith(_PARTITION_PREFIX)]


def parse_partition_month(path: str) -> str | None:
    """Parse the month from a partition path, or return None if it has no month."""
    name = path.rpartition("/")[2]
    return (
        unquote(name[len(_PARTITION_PREFIX) :])
        if name.startswith(_PARTITION_PREFIX) and name != _NULL_PARTITION_DIR
        else None
    )


def prune_partitions(paths: Iterable[str], months: Months | None) -> list[str]:
    """Keep the paths for ``months`` and those with no month. Keep all if ``months`` is None."""
    return [
        path
        for path in paths
        if months is None or parse_partition_month(path) in {None, *months}
    ]
