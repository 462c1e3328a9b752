"""Impute missing product weights so that those products need not be dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join
from salesmart.operators.rows import merge_by_id, global_aggregate
from salesmart.schemas import CATEGORY
from salesmart.workspace import materialize

_WEIGHT = "product_weight_g"
_SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
# Prior strength, in products of known weight, for smoothing category means towards the global mean.
_PRIOR_PRODUCTS = 2
# Logarithms are summed as fixed-point integers so that leave-one-out subtraction is exact.
_SCALE = 1_000_000


def impute_weights(products: DataFrame) -> DataFrame:
    """Return each product's known weight, leave-one-out estimate and filled weight.

    Assumes products in a category have similar density. The estimate is the category's mean weight,
    scaled by the ratio of each known product dimension to the category's mean for that dimension.
    Means are geometric and computed over the *other* products with a known weight.
    """
    known_weight = F.when(F.col(_WEIGHT) > 0, F.col(_WEIGHT))
    measures = (_WEIGHT, *_SIZE_COLUMNS)
    log_measures = {
        f"own_{name}": F.when(
            known_weight.isNotNull(), (F.log(name) * _SCALE).cast("bigint")
        )
        for name in measures
    }
    enriched_products = merge_by_id(products).withColumns(log_measures)

    sums = [F.sum(f"own_{name}").alias(f"sum_{name}") for name in measures]
    counts = [F.count(f"own_{name}").alias(f"count_{name}") for name in measures]
    category_stats = materialize(
        enriched_products.groupBy(CATEGORY).agg(*sums, *counts).fillna(0)
    )
    stat_cols = category_stats.columns[1:]
    global_stats = global_aggregate(
        category_stats, F.struct(*(F.sum(name).alias(name) for name in stat_cols))
    )
    stats_lookup = category_stats.select(
        CATEGORY, F.struct(*stat_cols).alias("peers"), global_stats.alias("all")
    )

    log_volume_ratio = sum(
        F.coalesce(F.log(dim) - _smoothed_log_mean(dim), F.lit(0))
        for dim in _SIZE_COLUMNS
    )
    estimated_weight = F.exp(
        F.coalesce(_smoothed_log_mean(_WEIGHT), F.lit(0)) + log_volume_ratio
    )
    return skew_join(
        enriched_products, stats_lookup, CATEGORY, match_nulls=True
    ).select(
        "product_id",
        known_weight.alias("known_weight_g"),
        estimated_weight.alias("estimated_weight_g"),
        F.coalesce(known_weight, estimated_weight).alias("filled_weight_g"),
    )


def _smoothed_log_mean(name: str) -> Column:
    """Return the category's leave-one-out mean log value, smoothed towards the global mean."""

    def get_leave_one_out_stats(stats_col: str) -> tuple[Column, Column]:
        log_value = F.col(f"own_{name}")
        total = F.col(f"{stats_col}.sum_{name}") - F.coalesce(log_value, F.lit(0))
        return total / _SCALE, F.col(
            f"{stats_col}.count_{name}"
        ) - log_value.isNotNull().cast("int")

    total, count = get_leave_one_out_stats("peers")
    prior = F.try_divide(*get_leave_one_out_stats("all"))
    return (total + _PRIOR_PRODUCTS * prior) / (count + _PRIOR_PRODUCTS)
