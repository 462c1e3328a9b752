"""Frequent itemset mining over the product categories in each order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.sizes import get_shuffle_partitions
from salesmart.schemas import CATEGORY
from salesmart.star.conformed import with_category
from salesmart.workspace import materialize


def mine_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    support_divisor: int = 1_000,
) -> DataFrame:
    """Find category sets in at least ``min_baskets`` orders with support >= 1/``support_divisor``.

    Parallel FP-growth does not enumerate an order's subsets, so an order containing every category
    is cheap. Each order is reduced to its distinct categories, regardless of its item count.
    """
    baskets = materialize(
        with_category(items, products, "inner")
        .dropna(subset=["order_id", CATEGORY])
        .groupBy("order_id")
        .agg(F.collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    basket_count = max(baskets.count(), 1)
    min_count = max(min_baskets, math.ceil(basket_count / support_divisor))
    min_support = min((min_count - 0.5) / basket_count, 1.0)
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(baskets)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(F.col("freq") >= min_count)
    return itemsets.select(
        F.array_join(F.array_sort("items"), "|").alias("categories"),
        F.array_size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / basket_count).alias("support"),
    )
