"""Item-to-item recommendations of products that a buyer has not yet purchased."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import wall_clock
from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import OrderedGroups
from salesmart.operators.rows import global_aggregate, union_all
from salesmart.operators.sizes import get_shuffle_partitions
from salesmart.schemas import BUYER_ID, PURCHASED_AT
from salesmart.star.conformed import buyer_orders
from salesmart.workspace import materialize

# Smoothing term added to a product's buyer count to avoid overconfident scores for rare products.
_PRIOR_BUYERS = 20
# A seed's candidates are looked up in pages of this size; page numbers are generated in chunks.
_PAGE_SIZE = 16
_CHUNK_SIZE = 4_096
# Each task aggregates the candidates for about this many purchases divided by ``top_k``.
_RECOMMENDATIONS_PER_TASK = 500_000


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    cutoff: date,
    top_k: int = 10,
) -> DataFrame:
    """Return each buyer's ``top_k`` unpurchased products, based on purchases before the cutoff.

    Each purchased product is a *seed* (the ``cue`` column). Its candidates are the products bought
    immediately before or after it, scored by the share of its buyers who did so. Every buyer also
    has a null seed, a popularity fallback that scores every product by its share of all buyers.
    A product's final score is its maximum over the buyer's seeds.

    Only consecutive purchases are paired, so the pair count is linear in the purchases. For a buyer
    with n purchased products, the results lie within each seed's first n + ``top_k`` candidates, so
    truncating there is exact.
    """
    past_orders = buyer_orders(orders, customers).filter(
        F.col(PURCHASED_AT) < wall_clock(cutoff)
    )
    first_purchases = (
        skew_join(items.dropna(subset="product_id"), past_orders, "order_id")
        .groupBy(BUYER_ID, "product_id")
        .agg(F.min(PURCHASED_AT).alias("first_bought"))
        .withColumn("shuffled", F.xxhash64(BUYER_ID, "product_id"))
    )
    histories = OrderedGroups.of(
        first_purchases, BUYER_ID, ["first_bought", "shuffled", "product_id"]
    )
    purchases = histories.rows.select(BUYER_ID, "product_id")
    seed_candidates = _rank_candidates(histories)

    depths = purchases.groupBy(BUYER_ID).agg((F.count("*") + top_k).alias("depth"))
    seeds = union_all(
        [skew_join(purchases.toDF(BUYER_ID, "cue"), depths, BUYER_ID), depths]
    )
    buyer_candidates = _get_top_candidates(seeds, seed_candidates)
    # Candidate generation fans out each task's input, so repartition before aggregating.
    num_partitions = max(
        get_shuffle_partitions(purchases),
        purchases.count() * top_k // _RECOMMENDATIONS_PER_TASK,
    )
    unpurchased = (
        union_all([buyer_candidates, purchases.withColumn("is_owned", F.lit(True))])
        .repartition(num_partitions, BUYER_ID, "product_id")
        .groupBy(BUYER_ID, "product_id")
        .agg(F.max("strength").alias("strength"), F.count("is_owned").alias("owned"))
        .filter(F.col("owned") == 0)
    )
    rank_window = Window.partitionBy(BUYER_ID).orderBy(F.desc("strength"), "product_id")
    ranked = unpurchased.withColumn("pick_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("pick_rank") <= top_k).select(
        BUYER_ID, "pick_rank", "product_id"
    )


def _get_top_candidates(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each row of ``seeds`` to its top ``depth`` candidates."""
    candidate_counts = candidates.groupBy("cue").agg(F.count("*").alias("length"))
    last_page = F.floor((F.least("depth", "length") - 1) / _PAGE_SIZE)
    chunk_start = F.col("run")
    num_partitions = F.lit(get_shuffle_partitions(seeds))
    requested_pages = (
        _salted_lookup_join(seeds, candidate_counts, ["cue"], num_partitions)
        .withColumn(
            "run", F.explode(F.sequence(F.lit(0), last_page, F.lit(_CHUNK_SIZE)))
        )
        .withColumn(
            "page",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _CHUNK_SIZE - 1, last_page)
                )
            ),
        )
    )
    pages = candidates.withColumn("page", F.floor(F.col("place") / _PAGE_SIZE))
    joined = _salted_lookup_join(
        requested_pages,
        pages,
        ["cue", "page"],
        F.ceil(num_partitions / (F.col("page") + 1)),
    )
    return joined.filter(F.col("place") < F.col("depth"))


def _salted_lookup_join(
    seeds: DataFrame, lookup: DataFrame, keys: list[str], num_salts: Column
) -> DataFrame:
    """Join seeds to a lookup table, salting the null seed, a hot key shared by every buyer."""
    num_salts = F.when(F.isnull("cue"), num_salts).otherwise(1).cast("bigint")
    seeds = seeds.withColumn("lane", F.pmod(F.xxhash64(BUYER_ID), num_salts))
    lookup = lookup.withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return skew_join(seeds, lookup, [*keys, "lane"], match_nulls=True).drop("lane")


def _rank_candidates(histories: OrderedGroups) -> DataFrame:
    """Return each seed's candidates with their score (``strength``) and 0-based rank (``place``)."""
    purchases = histories.rows
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    total_buyers = global_aggregate(purchases, F.count_distinct(BUYER_ID))
    popular = buyer_counts.withColumn("strength", F.col("buyers") / total_buyers)

    transitions = histories.with_previous("cue", F.col("product_id")).rows.dropna(
        subset="cue"
    )
    symmetric_pairs = F.stack(F.lit(2), "cue", "product_id", "product_id", "cue")
    grouped_pairs = transitions.select(
        symmetric_pairs.alias("cue", "product_id")
    ).groupBy("cue", "product_id")
    related = skew_join(
        grouped_pairs.count(), buyer_counts.toDF("cue", "buyers"), "cue"
    ).withColumn("strength", F.col("count") / (F.col("buyers") + _PRIOR_BUYERS))

    candidates = union_all([related, popular]).select(
        "cue", "product_id", "strength", (-F.col("strength")).alias("weakness")
    )
    ordered = OrderedGroups.of(candidates, "cue", ["weakness", "product_id"])
    return materialize(ordered.with_position("place").rows.drop("weakness"))
