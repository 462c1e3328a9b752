"""Helpers for DataFrame size estimates and parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance before expensive work if there are fewer input files than cores.

    Spark sizes scan tasks by bytes alone and cannot split a row group.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if len(df.inputFiles()) < cores else df
