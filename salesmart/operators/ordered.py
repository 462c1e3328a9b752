"""Skew-resistant running totals, lag/lead, as-of joins and medians for groups of any size.

A window function processes an entire group in one task. These operators instead range-partition the
rows into consecutive blocks, so a hot group spans as many blocks as it needs. Windows run within
each block, and state from preceding blocks comes from a summary with one row per group and block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators import Keys, key_list
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import total, union_all
from salesmart.workspace import materialize

_BLOCK = "_block"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped on ``by`` and sorted ascending on ``order``, which must have no ties."""

    blocks: DataFrame
    by: list[str]
    order: list[str]

    @classmethod
    def of(cls, df: DataFrame, by: Keys, order: Keys) -> OrderedGroups:
        """Range-partition rows into blocks, materialized so all readers see the same boundaries."""
        by, order = key_list(by), key_list(order)
        blocks = df.repartitionByRange(*by, *order).withColumn(
            _BLOCK, F.spark_partition_id()
        )
        return cls(materialize(blocks), by, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal block id."""
        return self.blocks.drop(_BLOCK)

    def keep(self, condition: Column) -> OrderedGroups:
        """Filter and materialize the rows for subsequent steps, preserving their block ids."""
        return replace(self, blocks=materialize(self.blocks.filter(condition)))

    def with_totals(self, **values: Column) -> OrderedGroups:
        """Add a struct per value: sum of preceding rows (``before``) and group total (``all``)."""

        def build_sums(value: Column, preceding: WindowSpec) -> dict[str, Column]:
            unbounded = preceding.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {
                "before": F.sum(value).over(preceding),
                "all": F.sum(value).over(unbounded),
            }

        def build_offsets(preceding: WindowSpec) -> Column:
            offsets = []
            for name in values:
                before, group_total = build_sums(F.col(name), preceding).values()
                others = group_total - F.col(name)
                offsets.append(
                    F.struct(before.alias("before"), others.alias("all")).alias(name)
                )
            return F.struct(*offsets)

        block_aggs = [total(value).alias(name) for name, value in values.items()]
        df = self._with_carried(block_aggs, build_offsets, F.asc)
        for name, value in values.items():
            fields = [
                (
                    _coalesce_zero(local_sum)
                    + _coalesce_zero(F.col(_CARRIED)[name][field])
                ).alias(field)
                for field, local_sum in build_sums(
                    value, self._earlier_in_block(F.asc)
                ).items()
            ]
            df = df.withColumn(name, F.struct(*fields))
        return replace(self, blocks=df.drop(_CARRIED))

    def with_position(self, name: str) -> OrderedGroups:
        """Add a zero-based row number within each group."""
        numbered = self.with_totals(**{name: F.lit(1)}).blocks
        return replace(self, blocks=numbered.withColumn(name, F.col(name)["before"]))

    def with_greatest_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum over the preceding rows of the group."""
        df = self._with_carried([F.max(value).alias(name)], F.max(name).over, F.asc)
        running_max = F.greatest(
            F.max(value).over(self._earlier_in_block(F.asc)), F.col(_CARRIED)
        )
        return replace(self, blocks=df.withColumn(name, running_max).drop(_CARRIED))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous non-null value in the group (lag, ignoring nulls)."""
        return self._with_nearest(name, value, F.asc, F.max_by)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next non-null value in the group (lead, ignoring nulls)."""
        return self._with_nearest(name, value, F.desc, F.min_by)

    def _with_nearest(
        self,
        name: str,
        value: Column,
        direction: Callable[[str], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        boundary = boundary_agg(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        ).alias("_edge")
        df = self._with_carried(
            [boundary], F.last("_edge", ignorenulls=True).over, direction
        )
        in_block = F.last(value, ignorenulls=True).over(
            self._earlier_in_block(direction)
        )
        df = df.withColumn(name, F.coalesce(in_block, F.col(_CARRIED)))
        return replace(self, blocks=df.drop(_CARRIED))

    def _earlier_in_block(self, direction: Callable[[str], Column]) -> WindowSpec:
        window = Window.partitionBy(*self.by, _BLOCK).orderBy(
            *map(direction, self.order)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _with_carried(
        self,
        block_aggs: list[Column],
        build_carryover: Callable[[WindowSpec], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Join each block to its group's carry-over state, computed from per-block aggregates.

        Only groups spanning multiple blocks have such state. At most one group crosses each
        boundary, so there are at most two state rows per block, which makes the broadcast safe.
        """
        keys = [*self.by, _BLOCK]
        window = Window.partitionBy(*self.by)
        preceding = window.orderBy(direction(_BLOCK)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = (
            self.blocks.groupBy(keys)
            .agg(*block_aggs)
            .withColumn(_CARRIED, build_carryover(preceding))
            .withColumn("_is_split", F.count("*").over(window) > 1)
            .filter("_is_split")
            .select(*keys, _CARRIED)
        )
        return skew_join(
            self.blocks, F.broadcast(carryover), keys, "left", match_nulls=True
        )


def as_of_join(
    df: DataFrame, states: DataFrame, by: Keys, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the latest state for each row's key at or before the row's timestamp.

    Both inputs must have at most one row per key and timestamp. A state with a null timestamp is
    valid from the beginning. State keys and values must be non-null; wrap nullable values in a
    struct. The inputs are merged in time order, so the cost is linear even for hot keys.
    """
    timeline = union_all(
        [
            states.select(*key_list(by), time_col, value_col).withColumn(
                "_is_row", F.lit(False)
            ),
            df.withColumn("_is_row", F.lit(True)),
        ]
    )
    merged = OrderedGroups.of(timeline, by, [time_col, "_is_row"]).with_previous(
        value_col, F.col(value_col)
    )
    return merged.rows.filter("_is_row").select(*df.columns, value_col)


def exact_medians(df: DataFrame, by: Keys, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column and the row ``count`` for each group.

    Avoids Spark's ``median``, which holds all distinct values of a group in one task's memory.
    """
    keys = key_list(by)
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    ranked = (
        OrderedGroups.of(histogram, keys, value_col)
        .with_totals(_rows=F.col("_copies"))
        .rows
    )
    count_below = F.col("_rows.before")
    count = F.col("_rows.all")
    return (
        ranked.filter(
            count.between(2 * count_below, 2 * (count_below + F.col("_copies")))
        )
        .groupBy(keys)
        .agg(F.avg(value_col).alias("median"), F.max(count).alias("count"))
    )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
