"""Test query plan properties that affect scalability: skew handling, shuffles and pushdown."""

import re

import pytest
from pyspark.sql import functions as F
from salesmart.operators import joins, products
from salesmart.operators.rows import merge_by_id
from salesmart.period import Period
from salesmart.reports.queries import star_sales_rollup, top_products_per_category
from salesmart.schemas import (
    ITEMS,
    LAKE_KEYS,
    LAKE_TABLES,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    REVIEWS,
)
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetSource
from salesmart.star.facts import sales_facts
from salesmart.star.queries import fact_sales, fact_sales_item_grain
from salesmart.workspace import run_concurrently, materialize
from tests.support import get_final_plan, get_input_files, settings

ROW_COUNT = 60_000


@pytest.fixture
def scaled_down_cluster(spark, monkeypatch):
    """Lower the size thresholds so the test data is planned as if it had billions of rows."""
    monkeypatch.setattr(products, "LARGE_PRODUCT", 5_000)
    conf_overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf_overrides):
        yield


def largest_task_share(df):
    checksum = F.bit_xor(F.xxhash64(*df.columns))
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("size"), checksum)
        .collect()
    )
    return max(row.size for row in partition_stats) / sum(
        row.size for row in partition_stats
    )


def make_skewed_rows(spark, hot_key=None):
    """Build rows with unique join keys, except that a third share one value in ``hot_key``."""
    row_id = F.col("id")
    skewed_id = F.when(row_id % 3 == 0, 0).otherwise(row_id)
    key_cols = {
        key: (skewed_id if key == hot_key else row_id).cast("string")
        for key in LAKE_KEYS.values()
    }
    value_cols = dict.fromkeys(
        ["price", "freight_value", "payment_value"], F.sin(row_id)
    )
    purchase_ts = F.timestamp_seconds(row_id).cast("timestamp_ntz")
    return spark.range(0, ROW_COUNT, numPartitions=8).withColumns(
        {**key_cols, **value_cols, PURCHASED_AT: purchase_ts}
    )


def test_skew_join_splits_hot_key_unlike_regular_join(spark, scaled_down_cluster):
    skewed_df = make_skewed_rows(spark, "seller_id").select("seller_id", "price")
    sellers_df = merge_by_id(make_skewed_rows(spark).select("seller_id", "id"))
    assert largest_task_share(skewed_df.join(sellers_df, "seller_id", "left")) > 1 / 3
    assert (
        largest_task_share(joins.skew_join(skewed_df, sellers_df, "seller_id", "left"))
        < 0.1
    )


@pytest.mark.parametrize(
    ("table", "key"),
    [
        ("order_items", "order_id"),
        ("order_items", "seller_id"),
        ("order_payments", "order_id"),
        ("shop_orders", "order_id"),
    ],
)
def test_sales_facts_splits_hot_key(spark, scaled_down_cluster, table, key):
    tables = {
        name: make_skewed_rows(spark, key if name == table else None)
        for name in LAKE_TABLES
    }
    facts_df = sales_facts(tables)
    plan = get_final_plan(facts_df.select(F.bit_xor(F.xxhash64(*facts_df.columns))))
    assert ("_cell" if key == "order_id" else "skew=true") in plan
    assert largest_task_share(facts_df) < 0.2


@pytest.mark.parametrize("distinct_amounts", [1_000, 1])
def test_high_fan_out_order_is_split_across_partitions(spark, distinct_amounts):
    def make_single_order_df(row_count):
        key_cols = dict.fromkeys(LAKE_KEYS.values(), F.lit("one"))
        amount = (F.col("id") % distinct_amounts + 1).cast("double")
        value_cols = dict.fromkeys(["price", "freight_value", "payment_value"], amount)
        return spark.range(row_count).withColumns(
            {**key_cols, **value_cols, PURCHASED_AT: F.lit(None)}
        )

    row_counts = {ITEMS: 1_000, PAYMENTS: 1_000, REVIEWS: 10}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        facts_df = sales_facts(
            {
                name: make_single_order_df(row_counts.get(name, 1))
                for name in LAKE_TABLES
            }
        )
        sum_of_products = F.sum(F.col("sales_amount") * F.col("total_amount"))
        partition_stats = (
            facts_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), sum_of_products)
            .collect()
        )
    _, counts, sums = zip(*partition_stats, strict=True)
    assert (sum(counts), sum(sums)) == (10**7, 10**7 * (distinct_amounts + 1) ** 2 / 4)
    assert max(counts) < 0.15 * 10**7


def test_unskewed_tables_are_shuffled_once_by_order_id(spark, small_tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(fact_sales(spark, small_tables))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*order_id", plan)) == 4
    assert "review_comment" not in plan and "order_status" not in plan


def test_single_day_read_uses_partition_pruning_and_predicate_pushdown(
    spark, small_tables
):
    source = ParquetSource(spark, small_tables)
    lake = Lake.scratch(spark)
    run_concurrently(
        spark, lambda name: lake.append(name, source.read(name)), LAKE_TABLES
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        orders_df = lake.narrowed(Period.parse("2024-11-29"))[ORDERS]
        plan = get_final_plan(orders_df)
    partition_values = {
        file.parent.name.partition("=")[2] for file in get_input_files(orders_df)
    }
    assert {value for value in partition_values if value[0].isdigit()} == {"2024-11"}
    assert f"LessThan({PURCHASED_AT},2024-11-30T00:00)" in plan


def test_anti_join_batch_does_not_shuffle_target_table(spark, large_tables):
    target_df = ParquetSource(spark, large_tables).read(ITEMS)
    batch_df = materialize(target_df.limit(10))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_final_plan(joins.anti_join_batch(batch_df, target_df, "order_id"))
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)


@pytest.mark.parametrize(
    ("query", "most"), [(star_sales_rollup, 11), (fact_sales_item_grain, 12)]
)
def test_star_queries_do_not_exceed_max_shuffle_count(spark, small_tables, query, most):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_final_plan(query(spark, small_tables)).count(
                "Exchange hashpartitioning"
            )
            <= most
        )


def test_top_products_applies_window_group_limit_before_shuffle(spark, small_tables):
    plan = get_final_plan(top_products_per_category(spark, small_tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
