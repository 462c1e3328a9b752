"""Approximate item price percentiles and heavy hitters, each in one pass with bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import CATEGORY
from salesmart.sketches import merge_group
from salesmart.star.conformed import with_category

PERCENTILES = (1, 25, 50, 75, 90, 99)


def price_quantiles(
    items: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate price percentiles per category.

    Each value is an observed price with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        with_category(items.dropna(subset="price"), products)
        .groupBy(CATEGORY)
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("items"),
            F.percentile_approx("price", fractions, accuracy).alias("price"),
        )
    )
    exploded = summaries.select(
        CATEGORY, "items", F.inline(F.arrays_zip("percentile", "price"))
    )
    return exploded.select(CATEGORY, "percentile", "items", "price")


def heavy_hitters(items: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find sellers and products with more than ``1 / inverse_support`` of all item rows.

    Ids with at least half that share may also be returned. The frequent-items sketches track
    ``20 * inverse_support`` ids, which bounds the estimation error to a fifth of the threshold.
    """
    max_items_tracked = 20 * inverse_support
    entity_ids = items.select(
        merge_group(),
        F.col("seller_id").alias("seller"),
        F.col("product_id").alias("product"),
    ).unpivot("merge_group", ["seller", "product"], "kind", "entity_id")
    partial_sketches = entity_ids.groupBy("kind", "merge_group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(entity_id, {max_items_tracked})").alias(
            "summary"
        ),
    )
    merged_sketches = partial_sketches.groupBy("kind").agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias("summary"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(summary, {2 * inverse_support})"))
    return (
        merged_sketches.select("kind", "rows", top_k.alias("entity_id", "items"))
        .filter(
            F.col("entity_id").isNotNull()
            & (F.col("items") > 0.75 * F.col("rows") / inverse_support)
        )
        .drop("rows")
    )
