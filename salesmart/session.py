"""Build a Spark session with the recommended settings for these jobs.

The settings do not affect results, so every job also accepts an externally created session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let AQE split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all build-side partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # A load reruns a few dozen query plans, so compile their generated code once and cache it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries never drop late data, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    *,
    hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. With ``hive``, the warehouse uses the Hive metastore."""
    builder = SparkSession.builder.appName("salesmart")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()
