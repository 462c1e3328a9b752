"""Multi-way join on a single key, for keys whose fan-out is too large for one task.

Adaptive query execution detects skew by input bytes, so it misses a key with a thousand rows on
each side that produces a million. This module counts rows per key and splits each skewed key across
a grid with one axis per table. A row is hashed to one bucket on its table's axis and replicated to
every cell in that bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from salesmart.operators.rows import union_all
from salesmart.operators.sieve import BloomFilter
from salesmart.operators.sizes import fits_broadcast, get_shuffle_partitions

LARGE_PRODUCT = 100_000
_MIN_CELLS = 16
_SHARES_PER_TASK = 4
_COPIES_PER_CHUNK = 1024


def product_join(
    tables: Sequence[DataFrame],
    key: str,
    required: int,
    prepare: Callable[..., Sequence[DataFrame]] = lambda *tables: tables,
) -> DataFrame:
    """Inner join the first ``required`` tables, then left join the rest.

    Skewed keys are detected first from the key columns alone, and only their rows use the grid.
    All other rows are shuffled once and joined in one stage. ``prepare`` is applied separately to
    the skewed and non-skewed subsets, and may filter the required tables or join them to others.
    """
    grids = _plan_skew_grids(tables, key)
    if grids is None:
        return _join_tables(prepare(*tables), [key], required)
    non_skewed = (df.join(grids, key, "left_anti") for df in tables)
    skewed = (df.join(grids, key) for df in tables)
    skewed_result = _join_on_grids(prepare(*skewed), key, required)
    return _join_tables(prepare(*non_skewed), [key], required).unionByName(
        skewed_result
    )


def _join_tables(
    tables: Sequence[DataFrame], keys: list[str], required: int
) -> DataFrame:
    joined = tables[0]
    for index, df in enumerate(tables[1:], start=1):
        joined = joined.join(df, keys, "inner" if index < required else "left")
    return joined


def _plan_skew_grids(tables: Sequence[DataFrame], key: str) -> DataFrame | None:
    """Return each skewed key with its ``_grid`` (buckets per axis), or None if no key is skewed.

    At most four keys per task can each exceed a quarter of the average rows per task, so the rest
    need no grid. This limit bounds the data collected and broadcast, and scales with the cluster.

    Large key sets are first counted by a short hash to reduce shuffle size. Hash collisions can only
    overestimate the output size, so every skewed key is still included in the exact count.
    """
    axes = range(len(tables))
    keys = union_all(
        tables[axis].select(key, F.lit(axis).alias("axis")) for axis in axes
    )
    sizes = [F.count_if(F.col("axis") == axis) for axis in axes]
    product = reduce(mul, (F.greatest(size, F.lit(1.0)) for size in sizes)).alias(
        "product"
    )
    keys = keys.dropna()
    is_skewed = F.col("product") > LARGE_PRODUCT
    if not fits_broadcast(keys):
        keys = keys.withColumn("_hash", F.hash(key))
        keys = BloomFilter.of(
            keys.groupBy("_hash").agg(product).filter(is_skewed), "_hash"
        ).caught(keys)
    key_counts = keys.groupBy(key).agg(F.array(*sizes), product)

    max_splits = _SHARES_PER_TASK * get_shuffle_partitions(keys)
    grids = []
    skewed_keys = key_counts.filter(is_skewed).orderBy(F.desc("product"), key)
    for key_value, counts, num_rows in skewed_keys.take(max_splits):
        exponent = min(
            math.log(min(num_rows / LARGE_PRODUCT, max_splits) + _MIN_CELLS, num_rows),
            1,
        )
        grids.append((key_value, [round(count**exponent) for count in counts]))
    if not grids:
        return None
    schema = StructType([keys.schema[key]]).add("_grid", ArrayType(IntegerType()))
    return F.broadcast(keys.sparkSession.createDataFrame(grids, schema))


def _join_on_grids(tables: Sequence[DataFrame], key: str, required: int) -> DataFrame:
    """Join deduplicated rows within each grid cell, then restore the duplicates.

    This lets duplicates be partitioned by content alone too, keeping task retries deterministic.
    """
    num_partitions = get_shuffle_partitions(tables[0])
    cell_keys = [key, "_grid", "_cell"]
    axes = range(len(tables))
    # An explicit partition count stops Spark from coalescing cells because their input is small.
    replicated = (
        _replicate_to_cells(tables[axis], axis, len(axes)).repartition(
            num_partitions, *cell_keys
        )
        for axis in axes
    )
    joined = _join_tables([df.hint("merge") for df in replicated], cell_keys, required)

    # An unmatched side counts as one row of nulls, unless the key has matches in other cells.
    default_counts = [(F.col("_grid")[axis] == 0).cast("bigint") for axis in axes]
    copies = reduce(
        mul, (F.coalesce(f"_copies_{axis}", default_counts[axis]) for axis in axes)
    )
    columns = joined.drop(*cell_keys[1:], *(f"_copies_{axis}" for axis in axes)).columns
    remaining = F.explode(
        F.sequence(copies, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    ).alias("_left")
    chunks = joined.filter(copies > 0).select(*columns, remaining)
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(_COPIES_PER_CHUNK)))
    repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    return repartitioned.select(*columns, F.explode(copy_indices)).select(columns)


def _replicate_to_cells(df: DataFrame, axis: int, num_axes: int) -> DataFrame:
    """Replicate each distinct row, with its count, to every cell in its hash bucket on ``axis``."""

    def count_cells(axes: range) -> Column:
        return reduce(
            mul, (F.greatest(F.col("_grid")[n], F.lit(1)) for n in axes), F.lit(1)
        )

    num_buckets = count_cells(range(axis, axis + 1))
    stride = count_cells(range(axis))
    distinct = df.groupBy(df.columns).agg(F.count("*").alias(f"_copies_{axis}"))
    replica_ids = F.sequence(
        F.lit(0), stride * count_cells(range(axis + 1, num_axes)) - 1
    )
    replicated = distinct.withColumn("_cell", F.explode(replica_ids))
    replica_id = F.col("_cell")
    bucket = F.pmod(F.xxhash64(*df.columns), num_buckets)
    offset = replica_id % stride
    return replicated.withColumn(
        "_cell", offset + bucket * stride + (replica_id - offset) * num_buckets
    )
