"""Suffix array construction and repeat detection over sequences of integer symbols.

The input has one row per ``doc``, ``offset`` and ``symbol``. Offsets may have gaps: a *segment* is
a run of consecutive offsets, and a suffix stops at the end of its segment. No task needs more than
one document or one block of the array at a time, however often a symbol or passage occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import OrderedGroups
from salesmart.operators.rows import union_all
from salesmart.workspace import materialize

_POSITION_KEY = ["doc", "offset"]
_SWEEP_SCHEMA = (
    "place bigint, doc bigint, offset int, lcp int, length int, is_open boolean"
)


def with_ordered_id(df: DataFrame, sort_cols: list[str], id_col: str) -> DataFrame:
    """Add a non-consecutive ID that increases with ``sort_cols``, which must form a unique key.

    IDs are stable across task retries but not necessarily across queries, so materialize the
    result before reusing it.
    """
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return ordered.withColumn(id_col, F.monotonically_increasing_id())


def find_longest_previous_matches(
    symbols: DataFrame, *, block: int = 1024
) -> DataFrame:
    """Return the ``length`` of the longest earlier match for each ``doc`` and ``offset``.

    A match is earlier if it starts at a lower (``doc``, ``offset``). The first occurrence of a
    symbol produces no row. Suffixes that share a prefix form an interval of the suffix array, and
    all but the earliest are repeats of that prefix. Each block of the array resolves the intervals
    it contains, and passes the earliest suffix of every interval that touches its boundary to the
    next level, where blocks are ``block`` times as wide.
    """
    pending = build_suffix_array(symbols).withColumn("length", F.lit(0))
    resolved = []
    width = 1
    num_symbols = symbols.count()
    while not resolved or width < num_symbols:
        width *= block
        blocks = pending.groupBy(F.expr(f"place div {width}").alias("block"))
        swept = materialize(blocks.applyInArrow(_sweep_block, _SWEEP_SCHEMA))
        resolved.append(swept.filter(~F.col("is_open")).drop("is_open"))
        pending = swept.filter("is_open").drop("is_open")
    repeats = union_all([*resolved, pending]).filter(F.col("length") > 0)
    return repeats.select(*_POSITION_KEY, "length")


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's sorted position (``place``) and its ``lcp`` with the previous suffix.

    Equal ranks bound the longest common prefix (LCP) to within a factor of two, and symbol
    comparisons determine its exact length. These are skipped where a pair continues the pair at
    the previous offset, which leaves at most n log n comparisons (Kärkkäinen, Manzini and Puglisi,
    "Permuted longest-common-prefix array", 2009). ``symbols`` is read several times.
    """
    suffixes = OrderedGroups.of(_rank_suffixes(symbols), [], ["ranks", *_POSITION_KEY])
    current = F.struct(*_POSITION_KEY, "remaining", "ranks")
    adjacent = suffixes.with_position("place").with_previous("before", current).rows

    offset, prev = F.col("offset"), F.col("before")
    equal_ranks = F.filter(
        F.zip_with("ranks", prev["ranks"], Column.eqNullSafe), lambda x: x
    )
    bound = F.call_function(
        "shiftleft", F.lit(1), F.coalesce(F.array_size(equal_ranks), F.lit(0))
    )
    min_remaining = F.least("remaining", prev["remaining"])
    predecessor = F.struct(
        prev["doc"].alias("doc"), (prev["offset"] - offset).alias("shift")
    )
    pairs = materialize(
        adjacent.select(
            "place",
            *_POSITION_KEY,
            predecessor.alias("partner"),
            predecessor.eqNullSafe(F.lag(predecessor).over(_document_window())).alias(
                "continues"
            ),
            (offset + F.least(F.shiftright(bound, 1), min_remaining)).alias(
                "least_end"
            ),
            (offset + F.least(bound - 1, min_remaining)).alias("greatest_end"),
        )
    )
    compared = pairs.join(_find_lcp_ends(pairs, symbols), "place", "left")
    lcp_end = F.max(F.coalesce("end", "least_end")).over(_document_window())
    return compared.select("place", *_POSITION_KEY, (lcp_end - offset).alias("lcp"))


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling: ``ranks[k]`` orders them by their first 2**k symbols.

    A segment is excluded from later iterations once its ranks cover its full length, so a few long
    segments do not cause the rest to be shuffled again.
    """
    with_gaps = symbols.withColumn(
        "gaps", F.col("offset") - F.row_number().over(_document_window())
    )
    segment_window = Window.partitionBy("doc", "gaps")
    suffixes = with_gaps.select(
        *_POSITION_KEY,
        F.count("*").over(segment_window).alias("size"),
        (F.max("offset").over(segment_window) - F.col("offset") + 1).alias("remaining"),
        F.array("symbol").alias("ranks"),
    )
    rank_cols = ["head", "tail"]
    prefix_length = 1
    finished = []
    suffixes = _with_rank_pairs(suffixes, prefix_length)
    max_length = suffixes.agg(F.max("size")).first()[0] or 0
    while prefix_length < max_length:
        finished.append(suffixes.filter(F.col("size") <= prefix_length))
        pending = suffixes.filter(F.col("size") > prefix_length)
        ranks = with_ordered_id(pending.select(rank_cols).distinct(), rank_cols, "rank")
        ranked = skew_join(pending, ranks, rank_cols)
        prefix_length *= 2
        doubled = ranked.withColumn(
            "ranks", F.array_append("ranks", F.col("rank"))
        ).drop("rank")
        suffixes = _with_rank_pairs(doubled, prefix_length)
    return union_all([*finished, suffixes]).select(*_POSITION_KEY, "remaining", "ranks")


def _with_rank_pairs(suffixes: DataFrame, span: int) -> DataFrame:
    """Add and materialize the ranks of each suffix's first and next ``span`` symbols.

    An empty tail gets rank -1 so that it sorts first.
    """
    head = F.element_at("ranks", -1)
    tail = F.when(
        F.col("remaining") > span, F.lead(head, span).over(_document_window())
    )
    return materialize(suffixes.withColumns({"head": head, "tail": tail.otherwise(-1)}))


def _find_lcp_ends(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compare symbols to find the end offset of the common prefix for each unresolved pair."""
    unresolved = pairs.filter(
        ~F.col("continues") & (F.col("least_end") < F.col("greatest_end"))
    )
    candidate_offsets = F.sequence("least_end", F.col("greatest_end") - 1)
    probes = unresolved.withColumn("at", F.explode(candidate_offsets))
    sides = F.array(
        F.struct(F.col("doc"), F.col("at").alias("offset")),
        F.struct(
            F.col("partner.doc"), (F.col("at") + F.col("partner.shift")).alias("offset")
        ),
    )
    joined = probes.select("place", "greatest_end", "at", F.inline(sides)).join(
        symbols, _POSITION_KEY
    )
    return (
        joined.groupBy("place", "greatest_end", "at")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .groupBy("place")
        .agg(
            F.min(
                F.when(F.col("differs"), F.col("at")).otherwise(F.col("greatest_end"))
            )
        )
        .toDF("place", "end")
    )


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc").orderBy("offset")


def _sweep_block(block: pa.Table) -> pa.Table:
    """Find each suffix's longest earlier match within a block of the suffix array.

    Suffixes that may have a longer match outside the block are flagged ``is_open``. They form a
    reduced suffix array, for which their ``lcp`` is recomputed.
    """
    block = block.sort_by("place")
    positions = list(
        zip(block["doc"].to_pylist(), block["offset"].to_pylist(), strict=True)
    )
    lcp_prev = block["lcp"].to_numpy().copy()
    lcp_next = np.append(lcp_prev[1:], np.iinfo(np.int32).max)
    lcp_above = _compute_lcp_with_earlier(positions, lcp_prev.tolist())
    lcp_below = _compute_lcp_with_earlier(positions[::-1], lcp_next[::-1].tolist())[
        ::-1
    ]
    length = np.maximum.reduce(
        [block["length"].to_numpy(), lcp_above, lcp_below]
    ).astype(np.int32)

    lcp_to_start = np.minimum.accumulate(lcp_prev)
    lcp_to_end = np.minimum.accumulate(lcp_next[::-1])[::-1]
    is_open = np.maximum(lcp_to_start, lcp_to_end) > length
    range_starts = np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    lcp_prev[is_open] = np.minimum.reduceat(lcp_prev, range_starts)
    key_cols = {name: block[name] for name in ("place", *_POSITION_KEY)}
    return pa.table({**key_cols, "lcp": lcp_prev, "length": length, "is_open": is_open})


def _compute_lcp_with_earlier(
    positions: list[tuple[int, int]], lcp_prev: list[int]
) -> list[int]:
    """Return each suffix's LCP with the nearest preceding entry that has an earlier position."""
    stack: list[tuple[tuple[int, int], int]] = []
    lengths = []
    for position, lcp in zip(positions, lcp_prev, strict=True):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        lengths.append(lcp if stack else 0)
        stack.append((position, lengths[-1]))
    return lengths
