"""Product co-purchase graph: association rules, connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.graphs.baskets import Baskets
from salesmart.operators.components import connected_components, relabel
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import union_all
from salesmart.workspace import materialize

# Iterations between checkpoints reuse the shuffles of the pool weights.
_CHECKPOINT_INTERVAL = 4


def bought_together(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs sharing at least ``min_baskets`` baskets, with confidence and lift."""
    overlaps = baskets.overlaps(min_baskets)
    shared = F.col("shared")
    baskets_a = F.col("baskets_a")
    baskets_b = F.col("baskets_b")
    pairs = (
        union_all(
            [overlaps.pairs, overlaps.giant_pairs(overlaps.products, min_baskets)]
        )
        .filter((shared >= min_baskets) & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b", baskets_a, baskets_b)
        .agg(F.max(shared).alias("shared"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        shared.alias("baskets"),
        baskets_a,
        baskets_b,
        (shared / baskets_a).alias("confidence_a_to_b"),
        (shared / baskets_b).alias("confidence_b_to_a"),
        (shared / baskets_a * baskets.count / baskets_b).alias("lift"),
    )


def product_families(
    baskets: Baskets, min_baskets: int = 2, jaccard_divisor: int = 20
) -> DataFrame:
    """Assign each product to a family: its connected component, labelled by the smallest id.

    Two products have an edge if they share at least ``min_baskets`` baskets and the Jaccard
    similarity of their basket sets is at least ``1 / jaccard_divisor``.
    """
    overlaps = baskets.overlaps(min_baskets)
    # A product linked to any cohort member by large baskets alone is also linked to the least
    # frequent member, so edges to that member produce the same components.
    rarest = F.min(F.struct("baskets", "product_id")).alias("rarest")
    representatives = (
        overlaps.products.groupBy("cohort").agg(rarest).select("cohort", "rarest.*")
    )
    pairs = union_all(
        [overlaps.pairs, overlaps.giant_pairs(representatives, min_baskets)]
    )

    shared = F.col("shared")
    union_size = F.col("baskets_a") + F.col("baskets_b") - shared
    edges = pairs.filter(
        (shared >= min_baskets) & (shared * jaccard_divisor >= union_size)
    )
    components = connected_components(edges.select("product_a", "product_b"))

    products = baskets.products.select(
        "product_id", F.col("product_id").alias("component")
    )
    products = relabel(products, "component", components)
    families = products.groupBy("component").agg(
        F.min("product_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return skew_join(products, families, "component").drop("component")


def copurchase_rank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``neighbours`` count of every co-purchased product.

    Edges are weighted by shared basket count but never materialized. Contributions are summed into
    one pool per basket and sent back to its products, so each iteration is linear in the item
    count. Products and pools use numeric surrogate keys, which are much cheaper to shuffle.
    """
    nodes = baskets.products.filter(F.col("link_weight") > 0).select(
        "product_id", "link_weight"
    )
    nodes = _assign_row_ids(nodes, "product")
    initial_score = 1 / max(nodes.count(), 1)
    # Force a sort-merge join: the weights compress so well on disk that Spark would broadcast them
    # even when they are large in memory.
    weights = (
        materialize(_build_pool_weights(baskets.members, nodes), compact=True)
        .dropna()
        .hint("merge")
    )

    scores = nodes.select("product", F.lit(initial_score).alias("score"))
    pool_total = F.sum(F.col("score") / F.col("link_weight")).alias("paid")
    score = (
        (1 - damping) * initial_score + damping * F.sum(F.col("paid") * F.col("times"))
    ).alias("score")
    for iteration in range(1, iterations + 1):
        pools = skew_join(weights, scores, "product").groupBy("pool").agg(pool_total)
        scores = skew_join(weights, pools, "pool").groupBy("product").agg(score)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    scores = nodes.join(scores, "product").select("product_id", "score")
    return _count_neighbours(baskets).join(scores, "product_id")


def _assign_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add unique non-negative row ids, materialized so they stay stable across reads."""
    return materialize(
        df.withColumn(id_col, F.monotonically_increasing_id()), compact=True
    )


def _build_pool_weights(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each ``product`` to every ``pool`` it contributes to, with the multiplier ``times``.

    Each basket total includes the product's own contribution. A per-product correction pool,
    weighted by the negated basket count, cancels these self-loops. Its id is negative.
    """
    pools = _assign_row_ids(members.select("order_id").distinct(), "pool")
    basket_weights = skew_join(members, pools, "order_id").withColumn("times", F.lit(1))
    corrections = members.groupBy("product_id").agg((-F.count("*")).alias("times"))
    weights = skew_join(union_all([basket_weights, corrections]), nodes, "product_id")
    pool = F.coalesce("pool", -1 - F.col("product")).alias("pool")
    return weights.select("product", pool, "times", "link_weight")


def _count_neighbours(baskets: Baskets) -> DataFrame:
    overlaps = baskets.overlaps()
    endpoints = F.explode(F.array("product_a", "product_b")).alias("product_id")
    small_basket_counts = overlaps.pairs.filter(F.col("giants") == 0).select(
        endpoints, F.lit(1).alias("count")
    )
    cohort_sizes = baskets.products.groupBy(F.col("cohort").alias("cohort_b")).count()
    large_basket_counts = (
        skew_join(overlaps.meetings, cohort_sizes, "cohort_b")
        .groupBy(F.col("cohort_a").alias("cohort"))
        .agg((F.sum("count") - 1).alias("count"))
    )
    counts = union_all(
        [
            small_basket_counts,
            skew_join(baskets.products, large_basket_counts, "cohort"),
        ]
    )
    return counts.groupBy("product_id").agg(F.sum("count").alias("neighbours"))
