"""Test the generic operators against equivalent built-in Spark or pure-Python logic."""

import statistics
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import joins
from salesmart.operators.components import connected_components
from salesmart.operators.ordered import OrderedGroups, as_of_join, exact_medians
from salesmart.operators.rows import (
    distinct_except,
    drop_incomplete,
    latest_changes,
    merge_by_id,
)
from tests.support import to_multiset, make_df, settings


@pytest.fixture
def many_blocks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def left(spark):
    return make_df(
        spark, "k string, a int", [("x", 1), ("x", 1), ("X", 2), ("", 3), (None, 4)]
    )


@pytest.fixture
def right(spark):
    return make_df(spark, "k string, b int", [("x", 5), ("x", 6), ("x ", 7), (None, 8)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(left, right, how):
    assert to_multiset(joins.skew_join(left, right, "k", how)) == to_multiset(
        left.join(right, "k", how)
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "1", "-1"])
def test_anti_join_is_null_safe_only_with_match_nulls(
    spark, left, right, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert to_multiset(joins.anti_join_batch(left, right, "k"), "a") == to_multiset(
            [(2,), (3,), (4,)]
        )
        assert to_multiset(
            joins.anti_join_batch(left, right, "k", match_nulls=True), "a"
        ) == to_multiset([(2,), (3,)])


def test_distinct_except_matches_subtract(left):
    excluded_df = left.filter("a > 2")
    assert to_multiset(distinct_except(left, excluded_df)) == to_multiset(
        left.subtract(excluded_df)
    )


def test_semi_join_does_not_fan_out_on_duplicate_keys(left, right):
    assert to_multiset(joins.semi_join(left, right, "k")) == to_multiset(
        [("x", 1), ("x", 1)]
    )
    assert joins.semi_join(left, right.limit(0), "k").isEmpty()


def test_inner_join_with_padded_keys_matches_left_join(left, right):
    non_null_df = left.dropna()
    padded_df = joins.pad_missing_keys(right, non_null_df, "k")
    assert to_multiset(non_null_df.join(padded_df, "k")) == to_multiset(
        non_null_df.join(right, "k", "left")
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    large_df = make_df(spark, "k string, a int", [("hot", a) for a in range(20_000)])
    small_df = make_df(spark, "k string, b int", [("hot", 1), ("hot", 2), ("cold", 3)])
    joined_df = joins.tiled_join(large_df, small_df, "k", spread_by="a")
    rows = joined_df.select("a", "b", F.spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (a, b) for a in range(20_000) for b in (1, 2)
    )
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


def test_merge_by_id_keeps_min_non_null_value_per_column(spark):
    rows = [("a", "～", None), ("a", "\U0001f600", 2), (None, "x", 1)]
    merged_df = merge_by_id(make_df(spark, "id string, name string, n int", rows))
    assert to_multiset(merged_df) == to_multiset([("a", "～", 2)])


def test_latest_changes_orders_by_timestamp_then_change_id(spark):
    change_log = [
        (3, "2024-01-01", "a", "w"),
        (1, "2024-01-02", "a", "x"),
        (2, "2024-01-02", "a", None),
    ]
    changes_df = make_df(
        spark,
        "change_id long, changed_at timestamp_ntz, id string, v string",
        change_log,
    )
    assert to_multiset(
        latest_changes(changes_df, "id"), "change_id", "v"
    ) == to_multiset([(2, None)])


def test_drop_incomplete_drops_null_and_nan_but_keeps_empty_strings(spark):
    df = make_df(
        spark, "t string, x double", [("", 1.0), (None, 1.0), ("a", float("nan"))]
    )
    assert to_multiset(drop_incomplete(df)) == to_multiset([("", 1.0)])


@pytest.mark.parametrize("by", [["g"], []])
def test_ordered_groups_match_window_functions(spark, many_blocks, by):
    rng = Random(2)
    groups = ["hot", "hot", "hot", "a", "z", None]
    values = [*[None] * 40, -3, 5]
    rows = [(rng.choice(groups), n, rng.choice(values)) for n in range(400)]
    df = make_df(spark, "g string, n int, v int", rows)
    value_col = F.col("v")

    ordered = OrderedGroups.of(df, by, "n").with_totals(total=value_col)
    ordered = ordered.with_previous("previous", value_col).with_next("next", value_col)

    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("n")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.struct(
            *(
                F.coalesce(F.sum(value_col).over(w), F.lit(0))
                for w in (preceding_window, group_window)
            )
        ),
        F.last(value_col, True).over(preceding_window),
        F.first(value_col, True).over(
            ordered_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert to_multiset(ordered.rows) == to_multiset(expected_df)

    ordered = (
        OrderedGroups.of(df, by, "n")
        .with_position("at")
        .with_greatest_before("top", value_col)
    )
    expected_df = df.select(
        "*",
        F.row_number().over(ordered_window) - 1,
        F.max(value_col).over(preceding_window),
    )
    assert to_multiset(ordered.rows) == to_multiset(expected_df)


def test_skewed_group_is_split_into_multiple_blocks(spark, many_blocks):
    df = spark.range(8_000).withColumn("g", F.lit("hot"))
    block_sizes = to_multiset(OrderedGroups.of(df, "g", "id").blocks.drop("id"))
    assert max(block_sizes.values()) < 2_000


def test_as_of_join_returns_latest_state_at_or_before_each_row(spark, many_blocks):
    states = [("a", ts, f"state {ts}") for ts in (10, 11, 150)]
    rows = [("a", ts) for ts in range(200)] + [("b", 20), (None, 20)]
    joined_df = as_of_join(
        make_df(spark, "k string, t int", rows),
        make_df(spark, "k string, t int, v string", states),
        "k",
        "t",
        "v",
    )

    def get_expected_state(key, ts):
        return next((v for k, t, v in reversed(states) if k == key and t <= ts), None)

    assert to_multiset(joined_df) == to_multiset(
        (key, ts, get_expected_state(key, ts)) for key, ts in rows
    )


def test_medians_are_exact(spark, many_blocks):
    rng = Random(3)
    groups = {
        size: [float(rng.randint(0, size)) for _ in range(size)]
        for size in range(1, 12)
    }
    groups[0] = [rng.random() for _ in range(500)]
    rows = [(group, value) for group, values in groups.items() for value in values]
    medians_df = exact_medians(make_df(spark, "g int, v double", rows), "g", "v")
    assert to_multiset(medians_df) == to_multiset(
        (g, statistics.median(v), len(v)) for g, v in groups.items()
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(1_000, 1_000 + n) for n in range(1, 200)]
    noise_edges = [(5_000, 5_000), (None, 3), (7, 6), (7, 6)]
    labelled_nodes = connected_components(
        make_df(spark, "a int, b int", chain_edges + star_edges + noise_edges)
    ).collect()
    by_component = groupby(
        sorted(labelled_nodes, key=lambda r: r.component), lambda r: r.component
    )
    components = sorted(sorted(row.node for row in rows) for _, rows in by_component)
    assert components == [list(range(201)), list(range(1_000, 1_200))]


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a string, b string")).collect() == []
