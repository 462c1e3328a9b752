"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.expected import prepend_view_definitions
from salesmart.sketches import buyers, items, queries
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(params=["large_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(folder, statement):
    return connect_duckdb(folder).sql(prepend_view_definitions(statement)).fetchall()


def test_approx_distinct_buyers_is_within_tolerance_for_each_period(spark, folder):
    exact_buyers = defaultdict(set)
    for _, buyer, ts in run_reference_sql(folder, "FROM orders_with_buyer"):
        periods = {"day": f"{ts:%F}", "month": f"{ts:%Y-%m}", "year": f"{ts:%Y}"}
        for period in [*periods.items(), ("all", "all")]:
            exact_buyers[period].add(buyer)
    rows = queries.approx_distinct_buyers(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(exact_buyers)
    for grain, period, estimate in rows:
        assert estimate == pytest.approx(len(exact_buyers[grain, period]), rel=0.03)


def test_sketches_have_bounded_size_and_ignore_row_order_and_duplicates(spark):
    ids_df = spark.range(300_000).select(F.col("id").cast("string"))
    purchase_ts = (
        F.lit("2024-01-01").cast("timestamp_ntz").alias("order_purchase_timestamp")
    )
    orders_df = ids_df.select(
        F.col("id").alias("order_id"), F.col("id").alias("customer_id"), purchase_ts
    )
    customers_df = ids_df.select("id", "id").toDF("customer_id", "customer_unique_id")

    sketches_df = buyers.daily_buyer_sketches(orders_df, customers_df)
    shuffled_sketches_df = buyers.daily_buyer_sketches(
        orders_df.union(orders_df).repartition(3), customers_df
    )
    estimates = to_multiset(buyers.buyers_by_period(sketches_df))
    assert len(sketches_df.first().sketch) < 140_000
    assert estimates == to_multiset(
        buyers.buyers_by_period(shuffled_sketches_df.union(sketches_df))
    )
    assert [row[2] for row in estimates] == pytest.approx([300_000] * 4, rel=0.03)


def test_approx_category_overlap_is_within_tolerance_for_each_pair(spark, folder):
    exact_buyers = defaultdict(set)
    for category, buyer in run_reference_sql(
        folder,
        """
        SELECT product_category_name, customer_unique_id
        FROM order_items JOIN merged_orders USING (order_id)
        JOIN merged_customers USING (customer_id) JOIN merged_products USING (product_id)
        WHERE product_category_name IS NOT NULL AND customer_unique_id IS NOT NULL
        """,
    ):
        exact_buyers[category].add(buyer)
    rows = queries.approx_category_overlap(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        combinations(sorted(exact_buyers), 2)
    )
    for a, b, approx_union, approx_intersection in rows:
        union = len(exact_buyers[a] | exact_buyers[b])
        intersection = len(exact_buyers[a] & exact_buyers[b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=0.03 * union
        )
        assert 0 <= approx_intersection <= approx_union


def test_approx_price_quantiles_are_observed_prices_within_rank_tolerance(
    spark, folder
):
    prices = dict(
        run_reference_sql(
            folder,
            """
            SELECT product_category_name, list(price ORDER BY price)
            FROM order_items LEFT JOIN merged_products USING (product_id)
            WHERE price IS NOT NULL GROUP BY ALL
            """,
        )
    )
    rows = queries.approx_price_quantiles(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (c, p) for c in prices for p in items.PERCENTILES
    )
    for category, percentile, count, price in rows:
        min_rank = bisect_left(prices[category], price) + 1
        max_rank = bisect_right(prices[category], price)
        tolerance = count / 1_000 + 1
        assert count == len(prices[category]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def check_heavy_hitters(result_df, pairs):
    total = len(pairs)
    exact_counts = Counter(
        key for pair in pairs for key in zip(("seller", "product"), pair, strict=True)
    )
    estimates = {
        (entity_type, entity_id): count
        for entity_type, entity_id, count in result_df.collect()
    }
    required_keys = {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count > total / 500
    }
    assert required_keys and required_keys <= set(estimates)
    for key, estimate in estimates.items():
        assert key[1] is not None and exact_counts[key] >= total / 1_000
        assert abs(estimate - exact_counts[key]) <= total / 1_000


def test_heavy_hitters(spark, folder):
    pairs = run_reference_sql(folder, "SELECT seller_id, product_id FROM order_items")
    check_heavy_hitters(queries.approx_heavy_hitters(spark, folder), pairs)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    interleaved_id = (
        F.when(row_id % 490 == 0, -1).when(row_id % 1_100 == 1, -2).otherwise(row_id)
    )
    clustered_id = F.when(row_id < 820, -1).otherwise(row_id)
    df = spark.range(400_000).select(
        interleaved_id.cast("string").alias("seller_id"),
        clustered_id.cast("string").alias("product_id"),
    )
    check_heavy_hitters(items.heavy_hitters(df), df.collect())
