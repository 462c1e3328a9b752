"""Identity resolution for accounts that belong to one person but span multiple buyer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components, relabel
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import merge_by_id
from salesmart.schemas import BUYER_ID
from salesmart.workspace import materialize


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts transitively connected by shared buyer ids.

    Nodes are buyer ids, and only accounts with multiple buyer ids add edges. The graph is therefore
    much smaller than the table, and a buyer with many accounts is still a single node.
    """
    id_pairs = customers.select("customer_id", BUYER_ID).dropna(subset="customer_id")
    accounts = materialize(
        merge_by_id(id_pairs).withColumnRenamed(BUYER_ID, "component")
    )
    edges = skew_join(id_pairs, accounts, "customer_id").select(BUYER_ID, "component")
    components = connected_components(edges)

    accounts = relabel(accounts, "component", components)
    buyers = id_pairs.select(F.col(BUYER_ID).alias("component")).distinct()
    buyer_counts = relabel(buyers, "component", components).groupBy("component").count()
    groups = (
        accounts.groupBy("component")
        .agg(F.min("customer_id").alias("group_id"), F.count("*").alias("accounts"))
        .join(buyer_counts, "component")
    )
    return skew_join(accounts, groups, "component", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("accounts", F.lit(1)).alias("accounts"),
        F.coalesce("count", F.lit(0)).alias("buyer_ids"),
    )
