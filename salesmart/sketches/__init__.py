"""Bounded-size sketches that approximate aggregates too expensive to compute exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return a grouping key for two-stage merges, so no task merges a sketch from every task."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
