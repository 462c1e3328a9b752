"""Fact table builders at three grains: item-payment-review, item, and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_key, days_between
from salesmart.functions.money import cents_or_null, from_cents, money_sum
from salesmart.operators.joins import semi_join_batch, skew_join, semi_join
from salesmart.operators.products import product_join
from salesmart.operators.rows import merge_by_id, union_all
from salesmart.operators.sieve import BloomFilter
from salesmart.operators.sizes import estimated_bytes, fits_broadcast
from salesmart.operators.slicing import Tables
from salesmart.schemas import (
    CUSTOMERS,
    DELIVERED,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
)
from salesmart.star.conformed import last_score

# The columns the sales fact reads from each table. Jobs that materialize its inputs keep only these.
FACT_INPUTS = {
    ORDERS: ("order_id", "customer_id", PURCHASED_AT),
    ITEMS: ("order_id", "product_id", "seller_id", "price", "freight_value"),
    PAYMENTS: ("order_id", "payment_value"),
    REVIEWS: ("order_id",),
    CUSTOMERS: ("customer_id",),
    SELLERS: ("seller_id",),
    PRODUCTS: ("product_id",),
}
# Below this ratio, the ids shuffled to build the Bloom filter are nearly as large as the items.
_ITEMS_PER_SELLER = 4


def sales_facts(tables: Tables) -> DataFrame:
    """Build the sales fact, with one row per combination of order, item, payment and review rows.

    Items are inner-joined to orders, customers, sellers and products, and fan out on duplicate
    keys. Payments and reviews are left-joined. Sums over this table therefore overstate sales; use
    ``build_item_facts`` for totals. ``date_id`` is the purchase timestamp and ``total_amount`` is
    the value of a single payment.

    The four tables keyed by order id are shuffled once and joined in a single stage. Skewed orders
    with too many fact rows for one task are split off first and joined in chunks. Orders and items
    are shuffled by customer or product only where that key is unmatched or duplicated. The same
    applies to sellers if that table is too large to broadcast but much smaller than the items.
    """
    tables = {
        name: tables[name].select(*columns) for name, columns in FACT_INPUTS.items()
    }
    child_tables = {CUSTOMERS: ORDERS, PRODUCTS: ITEMS}
    if _should_prefilter_sellers(tables[ITEMS], tables[SELLERS]):
        child_tables[SELLERS] = ITEMS
    bloom_filters = {
        name: _build_irregular_key_filter(
            tables[child_name], tables[name], *FACT_INPUTS[name]
        )
        for name, child_name in child_tables.items()
    }

    def join_dimension(df: DataFrame, name: str) -> DataFrame:
        if name not in bloom_filters:
            return df.join(tables[name], *FACT_INPUTS[name])
        candidates_df, passthrough_df = bloom_filters[name].split(df)
        dimension_df = bloom_filters[name].caught(tables[name])
        return passthrough_df.unionByName(
            candidates_df.join(dimension_df, *FACT_INPUTS[name])
        )

    def prepare_inputs(
        items: DataFrame, orders: DataFrame, *optional: DataFrame
    ) -> list[DataFrame]:
        matched_items = join_dimension(join_dimension(items, PRODUCTS), SELLERS)
        return [matched_items, join_dimension(orders, CUSTOMERS), *optional]

    join_inputs = [tables[name] for name in (ITEMS, ORDERS, PAYMENTS, REVIEWS)]
    facts = product_join(join_inputs, "order_id", required=2, prepare=prepare_inputs)
    return facts.select(
        F.col(PURCHASED_AT).alias("date_id"),
        "order_id",
        "product_id",
        "customer_id",
        "seller_id",
        F.col("price").alias("sales_amount"),
        "freight_value",
        F.col("payment_value").alias("total_amount"),
    )


def _should_prefilter_sellers(items: DataFrame, sellers: DataFrame) -> bool:
    key_bytes = estimated_bytes(items.select("seller_id"))
    return not fits_broadcast(
        sellers
    ) and key_bytes > _ITEMS_PER_SELLER * estimated_bytes(sellers)


def _build_irregular_key_filter(
    df: DataFrame, dimension_df: DataFrame, key: str
) -> BloomFilter:
    """Build a Bloom filter of null keys and keys that are missing or duplicated in the dimension.

    Every other key has exactly one match, so those rows can skip the join.
    """
    all_keys = df.select(key, F.lit(0).alias("rows")).union(
        dimension_df.select(key, F.lit(1))
    )
    match_counts = all_keys.groupBy(key).agg(F.sum("rows").alias("rows"))
    return BloomFilter.of(
        match_counts.filter((F.col("rows") != 1) | F.isnull(key)), key
    )


def filter_orders_with_facts(tables: Tables) -> DataFrame:
    """Return the order rows in a batch that produce at least one ``sales_facts`` row."""
    matched_items = semi_join_batch(tables[ITEMS], tables[SELLERS], "seller_id")
    matched_items = semi_join_batch(matched_items, tables[PRODUCTS], "product_id")
    matched_orders = semi_join_batch(tables[ORDERS], tables[CUSTOMERS], "customer_id")
    return semi_join_batch(matched_orders, matched_items, "order_id")


def build_item_facts(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build one fact row per item with a matching order, customer, seller and product.

    ``date_id`` is the purchase day. Price and freight are additive. ``total_amount`` is not,
    because it is the amount paid for the whole order.
    """
    order_totals = (
        union_all([orders, payments])
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min(PURCHASED_AT).alias(PURCHASED_AT),
            from_cents(F.sum(cents_or_null("payment_value"))).alias("total_amount"),
        )
    )
    matched_orders = semi_join(order_totals, customers, "customer_id")
    matched_items = semi_join(
        semi_join(items, sellers, "seller_id"), products, "product_id"
    )
    return skew_join(matched_items, matched_orders, "order_id").select(
        day_key(PURCHASED_AT).alias("date_id"),
        "order_id",
        "order_item_id",
        "product_id",
        "customer_id",
        "seller_id",
        F.col("price").alias("sales_amount"),
        "freight_value",
        "total_amount",
    )


def build_order_facts(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build one fact row per order, aggregating its items, payments and reviews separately.

    Every input is pre-aggregated by order id, so the joins need no additional shuffle.
    """
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        money_sum("price").alias("sales_amount"),
        money_sum("freight_value").alias("freight_value"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), money_sum("payment_value").alias("paid_amount")
    )
    review_stats = reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"), last_score()
    )

    facts = merge_by_id(orders)
    for agg_df in (item_totals, payment_totals, review_stats):
        facts = facts.join(agg_df, "order_id", "left")
    measures = [
        "items",
        "payments",
        "reviews",
        "sales_amount",
        "freight_value",
        "paid_amount",
    ]
    return facts.fillna(0, measures).select(
        "order_id",
        "customer_id",
        day_key(PURCHASED_AT).alias("date_id"),
        *measures,
        "last_score",
        days_between(PURCHASED_AT, DELIVERED).alias("delivery_days"),
    )
