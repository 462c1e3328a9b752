"""Tests for market basket analysis on large baskets, checked against all-pairs reference SQL."""

import pytest
from pyspark.sql import functions as F

from salesmart.expected import get_expected_sql
from salesmart.graphs import products, queries
from salesmart.graphs.baskets import Baskets
from salesmart.graphs.categories import mine_frequent_category_sets
from salesmart.schemas import ITEMS, PRODUCTS
from salesmart.sources.tables import read_tables
from tests.support import assert_matches_sql, to_multiset, make_df


@pytest.fixture(scope="module")
def mixed_baskets(spark, awkward_tables):
    """Return baskets on both sides of the size threshold to exercise both counting paths."""
    baskets = Baskets.of(*read_tables(spark, awkward_tables, ITEMS), giant_size=3)
    basket_counts = to_multiset(
        baskets.members.select("order_id", "is_giant").distinct(), "is_giant"
    )
    assert basket_counts[(True,)] > 10 and basket_counts[(False,)] > 0
    return baskets


@pytest.mark.parametrize(
    ("analysis", "query"),
    [
        (products.bought_together, queries.products_bought_together),
        (products.product_families, queries.product_families),
        (products.copurchase_rank, queries.product_copurchase_rank),
    ],
)
def test_large_basket_results_match_pairwise_sql(
    mixed_baskets, awkward_tables, analysis, query
):
    assert_matches_sql(analysis(mixed_baskets), get_expected_sql(query), awkward_tables)


def test_counts_pairs_shared_by_distinct_large_baskets(spark):
    items = [
        (f"o{n}", "1", product) for n in range(70) for product in ("a", "b", f"p{n}")
    ]
    baskets = Baskets.of(make_df(spark, ITEMS, items), giant_size=3)
    assert to_multiset(products.bought_together(baskets)) == to_multiset(
        [("a", "b", 70, 70, 70, 1, 1, 1)]
    )


@pytest.mark.parametrize("count", [1, 300])
def test_large_baskets_skip_pair_expansion_regardless_of_count(spark, count):
    items = spark.range(count * 1_000).select(
        F.floor(F.col("id") / 1_000).cast("string").alias("order_id"),
        (F.col("id") % 1_000).cast("string").alias("product_id"),
    )
    overlaps = Baskets.of(items).overlaps()
    assert overlaps.pairs.isEmpty() and to_multiset(overlaps.meetings, "giants") == {
        (count,): 1
    }


def test_full_catalogue_orders_are_not_expanded_into_pairs(spark):
    size = 100_000
    items = spark.range(2 * size).select(
        (F.col("id") < size).cast("string").alias("order_id"),
        (F.col("id") % size).cast("string").alias("product_id"),
    )
    baskets = Baskets.of(items)
    assert products.bought_together(baskets).isEmpty()
    families = products.product_families(baskets)
    assert to_multiset(families, "family_id", "family_size") == {("0", size): size}
    ranks = products.copurchase_rank(baskets, iterations=2)
    relative_score = F.round(F.col("score") * size, 6)
    assert to_multiset(ranks.select("neighbours", relative_score)) == {
        (size - 1, 1): size
    }


def test_order_with_many_categories_is_not_expanded(spark):
    catalogue = [(f"p{n}", f"c{n:02d}") for n in range(80)]
    items = [("everything", "1", product) for product, _ in catalogue]
    items += [
        (f"{product}-{n}", "1", product) for product, _ in catalogue for n in range(4)
    ]
    items += [(f"pair{n}", "1", product) for n in range(4) for product in ("p0", "p1")]
    itemsets = mine_frequent_category_sets(
        make_df(spark, ITEMS, items), make_df(spark, PRODUCTS, catalogue)
    )
    assert to_multiset(itemsets, "set_size", "baskets") == {
        (1, 5): 78,
        (1, 9): 2,
        (2, 5): 1,
    }
