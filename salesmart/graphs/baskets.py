"""Exact product co-occurrence counts that avoid expanding large baskets into pairs.

A basket is the set of products in one order. Pair generation is quadratic in basket size, which is
infeasible for an order containing much of the catalogue. Instead, products that appear in exactly
the same large baskets are grouped into a *cohort*, and large baskets are counted once per cohort
pair. There is no limit on the number of large baskets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join, tiled_join, semi_join
from salesmart.operators.rows import global_aggregate
from salesmart.workspace import materialize

LARGE_BASKET_THRESHOLD = 128
COHORT_COLUMNS = ["cohort_a", "cohort_b"]


@dataclass(frozen=True)
class Baskets:
    """Basket membership and per-product statistics derived from order items.

    ``members`` holds ``order_id``, ``product_id``, basket ``size`` and the large-basket flag
    ``is_giant`` for baskets with at least two products. ``products`` holds every ``product_id``
    with its number of ``baskets``, its ``cohort`` and its ``link_weight`` (weighted degree: the
    number of other products, summed over its baskets). ``count`` is the total number of baskets.
    """

    members: DataFrame
    products: DataFrame
    count: Column

    @classmethod
    def of(cls, items: DataFrame, giant_size: int = LARGE_BASKET_THRESHOLD) -> Baskets:
        """Build baskets. A cohort id is an order-independent 128-bit hash of its large baskets."""
        order_products = items.select("order_id", "product_id").dropna().distinct()
        sizes = order_products.groupBy("order_id").agg(F.count("*").alias("size"))
        members = materialize(skew_join(order_products, sizes, "order_id"))
        members = members.withColumn("is_giant", F.col("size") >= giant_size)

        hashes = (
            F.when(F.col("is_giant"), F.xxhash64(F.lit(seed), "order_id"))
            for seed in (0, 1)
        )
        products = members.groupBy("product_id").agg(
            F.count("*").alias("baskets"),
            F.concat_ws(
                "/", *(F.hex(F.bit_xor(hash_col)) for hash_col in hashes)
            ).alias("cohort"),
            F.sum(F.col("size") - 1).alias("link_weight"),
        )
        count = global_aggregate(members, F.count_distinct("order_id"))
        return cls(members.filter(F.col("size") > 1), materialize(products), count)

    def overlaps(self, min_baskets: int = 1) -> CoOccurrences:
        """Count co-occurrences among products that appear in at least ``min_baskets`` baskets."""
        frequent_products = self.products.filter(F.col("baskets") >= min_baskets)
        members = skew_join(self.members, frequent_products, "product_id")

        cohorts = members.filter("is_giant").select("order_id", "cohort").distinct()
        left, right = (cohorts.toDF("order_id", name) for name in COHORT_COLUMNS)
        joined = tiled_join(left, right, "order_id", spread_by="cohort_a")
        cohort_pairs = materialize(
            joined.groupBy(COHORT_COLUMNS).agg(F.count("*").alias("giants"))
        )

        small_baskets = members.filter(~F.col("is_giant"))
        left, right = (
            small_baskets.select("order_id", "size", *get_pair_side_columns(side))
            for side in "ab"
        )
        pairs = tiled_join(left, right, "order_id", spread_by="product_a", size="size")
        pairs = pairs.filter(F.col("product_a") < F.col("product_b")).drop("order_id")
        pairs = skew_join(
            pairs.groupBy(pairs.columns).count(), cohort_pairs, COHORT_COLUMNS, "left"
        )
        pairs = pairs.fillna({"giants": 0}).withColumn(
            "shared", F.col("count") + F.col("giants")
        )
        return CoOccurrences(frequent_products, pairs.drop("count"), cohort_pairs)


@dataclass(frozen=True)
class CoOccurrences:
    """Basket co-occurrence counts for a set of ``products``.

    ``pairs`` holds product pairs that share a small basket, with columns suffixed ``_a`` and ``_b``
    and the smaller id first. ``shared`` counts all common baskets and ``giants`` the large ones.
    ``meetings`` holds the non-zero ``giants`` count of each cohort pair, in both directions.
    """

    products: DataFrame
    pairs: DataFrame
    meetings: DataFrame

    def giant_pairs(self, candidates: DataFrame, min_shared: int) -> DataFrame:
        """Pair each product with ``candidates`` sharing at least ``min_shared`` large baskets."""
        cohort_pairs = self.meetings.filter(F.col("giants") >= min_shared)
        left = materialize(
            skew_join(
                self.products.select(get_pair_side_columns("a")),
                cohort_pairs,
                "cohort_a",
            )
        )
        right = semi_join(
            candidates.select(get_pair_side_columns("b")), cohort_pairs, "cohort_b"
        )
        pairs = tiled_join(left, right, "cohort_b", spread_by="product_a")
        return pairs.withColumn("shared", F.col("giants"))


def get_pair_side_columns(side: str) -> list[Column]:
    """Return the product columns aliased for one side of a pair, ``a`` or ``b``."""
    attributes = [F.col(name).alias(f"{name}_{side}") for name in ("baskets", "cohort")]
    return [F.col("product_id").alias(f"product_{side}"), *attributes]
