"""Count the units of a corpus, such as words or n-grams, and sum unit values per document.

The unit table grows with the corpus and stays distributed. A bounded number of the most frequent
units, which cover nearly all of any text and all hot keys, is broadcast to the tasks; the remaining
units are looked up with a join. The sums do not depend on the frequency cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import (
    ComputedColumns,
    TokenizedTexts,
    iter_chunk_slices,
    to_list_array,
    with_computed_columns,
)
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import union_all
from salesmart.workspace import materialize

# A task merges its buffered counts at this size, and flushes if the buffer is still half full.
_MAX_BUFFERED_UNITS = 2**20
_COUNT_COLUMNS = ("trained", "uses")

Splitter = Callable[[pa.Array], TokenizedTexts]


@dataclass(frozen=True)
class UnitValues:
    """A tokenizer (``split``) and a lookup ``table`` of each ``unit``, its ``uses`` and values."""

    split: Splitter
    table: DataFrame

    @property
    def names(self) -> list[str]:
        """The names of the value columns."""
        return [name for name in self.table.columns if name not in ("unit", "uses")]


def count_units(texts: DataFrame, split: Splitter, unit_type: str) -> DataFrame:
    """Count occurrences of each ``unit`` in all rows (``uses``) and training rows (``trained``).

    Training rows are those where ``training`` is true. ``text`` and ``training`` must not be null.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                buffer.append(
                    _count_chunk_units(
                        split(batch["text"][chunk]), batch["training"][chunk]
                    )
                )
                if sum(map(len, buffer)) >= _MAX_BUFFERED_UNITS:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0]) >= _MAX_BUFFERED_UNITS // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    schema = f"unit {unit_type}, trained bigint, uses bigint"
    partial_counts = texts.select("text", "training").mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy("unit").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def sum_unit_values(
    texts: DataFrame, lookups: Sequence[UnitValues], max_units: int
) -> DataFrame:
    """Replace each row's ``text`` with the sum of each value column over its units, in one scan.

    At most ``max_units`` units per lookup are collected to the driver and broadcast to the tasks.
    """
    rare_cols = [f"rare_{i}" for i in range(len(lookups))]
    aggregators, fields = [], []
    for lookup, rare_col in zip(lookups, rare_cols, strict=True):
        aggregators.append(_make_frequent_unit_aggregator(lookup, rare_col, max_units))
        fields += [f"{name} double" for name in lookup.names]
        fields.append(f"{rare_col} array<{dict(lookup.table.dtypes)['unit']}>")

    # Run all aggregators in one function, since each extra one would need its own Python worker.
    def aggregate_chunk(chunk: pa.Array) -> ComputedColumns:
        return {
            name: values for agg in aggregators for name, values in agg(chunk).items()
        }

    partial_sums = with_computed_columns(
        texts, F.col("text"), ", ".join(fields), aggregate_chunk
    )
    df = materialize(
        partial_sums.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    value_cols = [name for lookup in lookups for name in lookup.names]
    rare_units = (
        df.select("row", F.explode(rare_col).alias("unit")) for rare_col in rare_cols
    )
    rare_values = union_all(
        skew_join(units, lookup.table, "unit").drop("unit")
        for units, lookup in zip(rare_units, lookups, strict=True)
    )
    sums = F.struct(*(F.sum(name).alias(name) for name in value_cols))
    df = df.drop(*rare_cols).join(
        rare_values.groupBy("row").agg(sums.alias("rare")), "row", "left"
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rare")[name], F.lit(0))
        for name in value_cols
    }
    return df.withColumns(totals).drop("row", "rare")


def _count_chunk_units(tokens: TokenizedTexts, training: pa.Array) -> pa.Table:
    size = len(tokens.distinct)
    is_training = training.to_numpy(zero_copy_only=False)
    train_counts = np.bincount(
        tokens.codes[np.repeat(is_training, tokens.counts)], minlength=size
    )
    total_counts = np.bincount(tokens.codes, minlength=size)
    return pa.table(
        {"unit": tokens.distinct, "trained": train_counts, "uses": total_counts}
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by("unit", use_threads=False)
    sums = groups.aggregate([(name, "sum") for name in _COUNT_COLUMNS])
    return pa.table(
        {"unit": sums["unit"], **{name: sums[f"{name}_sum"] for name in _COUNT_COLUMNS}}
    )


def _make_frequent_unit_aggregator(
    lookup: UnitValues, rare_col: str, max_units: int
) -> Callable[[pa.Array], ComputedColumns]:
    """Build a function that sums frequent units' values and lists the rest in ``rare_col``."""
    frequent = _get_most_frequent_units(lookup.table, max_units).toArrow()
    split = lookup.split
    index = pd.Index(units := frequent["unit"].to_numpy(), dtype=units.dtype)
    # Missing units get index -1, which selects the appended zero.
    values = {name: np.append(frequent[name].to_numpy(), 0.0) for name in lookup.names}

    def sum_frequent_units(chunk: pa.Array) -> ComputedColumns:
        tokens = split(chunk)
        distinct = tokens.distinct.to_numpy(zero_copy_only=False)
        indices = index.get_indexer(pd.Index(distinct, dtype=distinct.dtype))
        sums = {
            name: tokens.total(array[indices][tokens.codes])
            for name, array in values.items()
        }
        is_rare = (indices < 0)[tokens.codes]
        rare_units = tokens.distinct.take(tokens.codes[is_rare])
        return {**sums, rare_col: to_list_array(rare_units, tokens.total(is_rare))}

    return sum_frequent_units


def _get_most_frequent_units(table: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short units.

    The cutoff comes from a frequency histogram, which avoids a global sort.
    """
    short_units = table.where(F.octet_length(F.col("unit").cast("string")) <= 64)
    freq_bin = F.floor(8 * F.log2("uses"))
    remaining = limit
    for bin_id, count in sorted(
        short_units.groupBy(freq_bin).count().collect(), reverse=True
    ):
        remaining -= count
        if remaining < 0:
            return short_units.where(freq_bin > bin_id).drop("uses")
    return short_units.drop("uses")
