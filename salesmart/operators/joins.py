"""Skew-tolerant equi-joins that distribute hot keys across tasks.

None of them forces a broadcast: Spark broadcasts a side if it is small enough, and shuffles
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import Keys, key_list
from salesmart.operators.sizes import get_shuffle_partitions

ROWS_PER_TILE = 256


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which AQE can split hot keys of ``left``.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle and
    nothing downstream relies on its partitioning. A plain join to a table just aggregated by the
    join key, or one followed by an aggregation on that key, does not qualify, so the hot key goes
    to a single task. Null-safe equality hashes differently from the raw key, so this join gets its
    own shuffles. The right side of an outer join is never split: aggregate it first.
    """
    keys = key_list(on)
    if not match_nulls:
        right = right.dropna(subset=keys)
        if how in ("inner", "left_semi"):
            left = left.dropna(subset=keys)
    right_aliases = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{right_aliases[key]}`" for key in keys) or "true"
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join(
    left: DataFrame, right: DataFrame, on: Keys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join key is in ``right``, preserving duplicates."""
    return skew_join(
        left, _distinct_keys(right, on), on, "left_semi", match_nulls=match_nulls
    )


def anti_join(
    left: DataFrame, right: DataFrame, on: Keys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose join key is not in ``right``, preserving duplicates."""
    return skew_join(
        left, _distinct_keys(right, on), on, "left_anti", match_nulls=match_nulls
    )


def semi_join_batch(
    table: DataFrame, batch: DataFrame, on: Keys, *, match_nulls: bool = False
) -> DataFrame:
    """Like ``semi_join``, but skip the key deduplication shuffle for a much smaller batch."""
    return skew_join(
        table, batch.select(key_list(on)), on, "left_semi", match_nulls=match_nulls
    )


def anti_join_batch(
    batch: DataFrame, table: DataFrame, on: Keys, *, match_nulls: bool = False
) -> DataFrame:
    """Return batch rows whose join key is not in a much larger table. The batch is read twice.

    Spark cannot broadcast the left side of an anti join, so the table is first filtered by the
    batch's keys. If there are few enough keys, Spark applies that filter during the scan.
    """
    existing_keys = semi_join_batch(
        table.select(key_list(on)), batch, on, match_nulls=match_nulls
    )
    return anti_join(batch, existing_keys, on, match_nulls=match_nulls)


def pad_missing_keys(df: DataFrame, reference_df: DataFrame, on: Keys) -> DataFrame:
    """Append a null-padded row for each key of ``reference_df`` that is missing from ``df``.

    An inner join of ``reference_df`` to the result equals a left join to ``df``, except for null
    keys. Unlike the left join, it can be split when the hot key is on the right.
    """
    keys = key_list(on)
    required_keys, existing_keys = (
        frame.select(keys).distinct() for frame in (reference_df, df)
    )
    return df.unionByName(
        required_keys.join(existing_keys, keys, "left_anti"), allowMissingColumns=True
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Keys, spread_by: str, size: str | None = None
) -> DataFrame:
    """Perform a salted many-to-many inner join that splits each key's work across tasks.

    AQE detects skew by bytes read, so it misses a key with small inputs but a large join output.
    Each key's left rows are salted by the hash of ``spread_by`` into tiles of about
    ``ROWS_PER_TILE`` rows, and its right rows are replicated to each tile. If both sides already
    have a column with the left row count per key, pass its name as ``size``.
    """
    keys = key_list(on)
    if size is None:
        size = "_size"
        key_counts = left.groupBy(keys).agg(F.count("*").alias(size))
        left = skew_join(left, key_counts, keys)
        right = skew_join(right, key_counts, keys)
    num_tiles = F.ceil(F.col(size) / ROWS_PER_TILE)
    salted = left.withColumn("_tile", F.pmod(F.xxhash64(spread_by), num_tiles)).drop(
        size
    )
    replicated = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).drop(size)
    # An explicit partition count stops AQE from coalescing tiles because their input is small.
    num_partitions = get_shuffle_partitions(left)
    salted, replicated = (
        side.repartition(num_partitions, *keys, "_tile")
        for side in (salted, replicated)
    )
    return salted.hint("merge").join(replicated, [*keys, "_tile"]).drop("_tile")


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    return df.select(key_list(on)).distinct()
