"""Approximate distinct buyer counts using theta sketches.

A sketch retains the smallest buyer id hashes. Sketches support union and intersection, and the
result is unaffected by row order or duplicates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_of, month_key
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import merge_by_id
from salesmart.operators.sizes import get_shuffle_partitions
from salesmart.schemas import BUYER_ID, CATEGORY, PURCHASED_AT
from salesmart.sketches import merge_group
from salesmart.star.conformed import buyer_orders, with_category, with_customer
from salesmart.workspace import materialize

# A sketch holds 2**14 hashes in 128 KB. It is exact up to that many buyers, and has a standard
# error of 0.8% above that.
SKETCH_BITS = 14


def daily_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one buyer ``sketch`` per purchase ``day``."""
    purchases = buyer_orders(orders, customers).withColumn("day", day_of(PURCHASED_AT))
    return _buyer_sketches(purchases, "day")


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall, using only the daily sketches.

    A day may have several sketches, so late-arriving orders can be appended as a separate sketch.
    """
    periods = {
        "day": F.col("day").cast("string"),
        "month": month_key("day"),
        "year": F.substring_index(month_key("day"), "-", 1),
        "all": F.lit("all"),
    }
    merged_sketch = F.theta_union_agg("sketch", SKETCH_BITS)
    return (
        sketches.withColumns(periods)
        .unpivot("sketch", list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("buyers"))
    )


def category_overlap(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the size of the buyer union and intersection for each pair of categories.

    Purchases are aggregated in a single pass into one sketch per category, avoiding a self-join on
    buyer. Each output row then costs one comparison of two sketches.
    """
    buyers = with_customer(merge_by_id(orders), customers, BUYER_ID).select(
        "order_id", BUYER_ID
    )
    purchases = skew_join(with_category(items, products, "inner"), buyers, "order_id")
    sketches = materialize(
        _buyer_sketches(purchases.dropna(subset=[BUYER_ID, CATEGORY]), CATEGORY)
    )

    # Block-partition the cross join so a sketch is shuffled once per block, not once per pair.
    num_partitions = get_shuffle_partitions(sketches)
    grid_size = math.isqrt(num_partitions) + 1
    hash_bucket = F.pmod(F.hash(CATEGORY), grid_size)
    all_buckets = F.explode(F.lit(list(range(grid_size))))
    left = sketches.select(CATEGORY, "sketch", hash_bucket, all_buckets).toDF(
        "category_a", "a", "x", "y"
    )
    right = sketches.select(CATEGORY, "sketch", all_buckets, hash_bucket).toDF(
        "category_b", "b", "x", "y"
    )
    pairs = left.repartition(num_partitions, "x", "y").join(right, ["x", "y"])

    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        pairs.filter(F.col("category_a") < F.col("category_b"))
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_buyers"),
            intersection_size.alias("both"),
        )
        .withColumn("shared_buyers", F.least("both", "either_buyers"))
        .drop("both")
    )


def _buyer_sketches(purchases: DataFrame, group_col: str) -> DataFrame:
    # Hash the ids first because theta sketches ignore the empty string, which is a valid id.
    sketch = F.theta_sketch_agg(F.xxhash64(BUYER_ID), SKETCH_BITS).alias("sketch")
    partial_sketches = (
        purchases.select(group_col, BUYER_ID, merge_group())
        .groupBy(group_col, "merge_group")
        .agg(sketch)
    )
    return partial_sketches.groupBy(group_col).agg(
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch")
    )
