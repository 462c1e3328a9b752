"""Helpers to union, aggregate, deduplicate and gap-fill rows.

Deduplication uses aggregates rather than windows, so hot keys are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column
from salesmart.operators import Keys, key_list


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery, usable with any DataFrame."""
    return rows.select(aggregate).scalar()


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a value, optionally filtered by ``where``, returning 0 if there is nothing to sum."""
    included = as_column(value) if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(included), F.lit(0))


def merge_by_id(rows: DataFrame) -> DataFrame:
    """Return one row per non-null id (the first column), with each other column's non-null minimum.

    The result is independent of row order and duplicates.
    """
    key, *value_cols = rows.columns
    min_exprs = [F.min(name).alias(name) for name in value_cols]
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(*min_exprs)


def latest_changes(changes: DataFrame, by: Keys) -> DataFrame:
    """Return the latest change log record per non-null key, by timestamp and then log position."""
    keys = key_list(by)
    value_cols = [name for name in changes.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct("changed_at", "change_id"))
    per_key = changes.dropna(subset=keys).groupBy(keys).agg(latest.alias("_latest"))
    return per_key.select(*keys, "_latest.*").select(changes.columns)


def distinct_except(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``other``, using null-safe equality.

    Uses a single aggregate because Spark's ``subtract`` is a join, which shuffles every duplicate.
    """
    combined = union_all(
        [rows, other.select(*rows.columns, F.lit(True).alias("_other"))]
    )
    match_counts = combined.groupBy(rows.columns).agg(
        F.count("_other").alias("_others")
    )
    return match_counts.filter(F.col("_others") == 0).drop("_others")


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Empty strings do not count as missing."""
    return rows.dropna(how="any")


def build_date_spine(rows: DataFrame, date_col: str) -> DataFrame:
    """Return every date from a column's minimum through its maximum; empty if it has no dates.

    The result size is bounded by the date range, regardless of the input row count.
    """
    date_range = rows.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("_days"))
    return date_range.select(F.explode("_days").alias(date_col))
