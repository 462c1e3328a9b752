"""Market basket and identity resolution queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.graphs import categories, identity, products
from salesmart.graphs.baskets import Baskets
from salesmart.schemas import CUSTOMERS, ITEMS, PRODUCTS
from salesmart.sources.tables import read_tables


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders."""
    return products.bought_together(Baskets.of(*read_tables(spark, folder, ITEMS)))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product to a family of frequently co-purchased products."""
    return products.product_families(Baskets.of(*read_tables(spark, folder, ITEMS)))


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return products.copurchase_rank(Baskets.of(*read_tables(spark, folder, ITEMS)))


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category sets that frequently co-occur in an order."""
    return categories.mine_frequent_category_sets(
        *read_tables(spark, folder, ITEMS, PRODUCTS)
    )


def buyer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to an identity group representing one person."""
    return identity.resolve_identity_groups(*read_tables(spark, folder, CUSTOMERS))
