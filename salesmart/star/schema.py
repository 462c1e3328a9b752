"""Table names, join keys and builder for the five-table star schema."""

from __future__ import annotations

from salesmart.operators.slicing import Tables
from salesmart.sources.warehouse import FACT_SALES
from salesmart.star.dimensions import DIMENSIONS
from salesmart.star.facts import sales_facts

STAR_TABLES = (*DIMENSIONS, FACT_SALES)

# Join keys for each dimension, as (fact column, dimension column).
FACT_JOIN_KEYS = {
    "dim_customer": ("customer_id", "customer_id"),
    "dim_product": ("product_id", "product_id"),
    "dim_seller": ("seller_id", "seller_id"),
    "dim_date": ("date_id", "full_date"),
}


def build_star_schema(tables: Tables) -> Tables:
    """Build the four dimensions and the sales fact from the seven source tables."""
    dimensions = {
        name: dim.build(tables[dim.source_table]) for name, dim in DIMENSIONS.items()
    }
    return {**dimensions, FACT_SALES: sales_facts(tables)}
