"""Tests for surrogate keys and placeholders across incremental, repeated and interrupted loads."""

import pytest

from salesmart.plans.surrogates import KEYED_FACTS, SurrogateKeyStar
from salesmart.schemas import CATEGORY, ITEMS, LAKE_TABLES, PRODUCTS
from salesmart.sources.warehouse import Warehouse
from tests.support import to_multiset, make_df, get_input_files


class FailingWarehouse(Warehouse):
    def append(self, name, df):
        if name == KEYED_FACTS:
            raise InterruptedError
        super().append(name, df)


def batch(spark, sold_product_ids, products):
    rows_by_table = {
        ITEMS: [{"product_id": product_id} for product_id in sold_product_ids],
        PRODUCTS: products,
    }
    return {
        name: make_df(spark, name, rows_by_table.get(name, [])) for name in LAKE_TABLES
    }


def members(warehouse):
    columns = "product_key", "product_id", CATEGORY, "is_placeholder"
    return sorted(to_multiset(warehouse.read("keyed_dim_product"), *columns).elements())


def test_late_arriving_dimension_fills_placeholder_without_rewriting_facts(spark):
    warehouse = Warehouse.scratch(spark)
    star = SurrogateKeyStar(warehouse)
    star.load(
        "one", batch(spark, ["z", "m", "m", None], [("z", "toys"), ("unsold", "art")])
    )
    unknown_member = (0, None, None, False)
    toys_member = (2, "z", "toys", False)
    assert members(warehouse) == [unknown_member, (1, "m", None, True), toys_member]
    files_before = set(get_input_files(warehouse.read(KEYED_FACTS)))

    star.load(
        "two", batch(spark, ["a", "z"], [("m", "maps"), ("m", None), ("z", "renamed")])
    )
    assert members(warehouse) == [
        unknown_member,
        (1, "m", "maps", False),
        toys_member,
        (3, "a", None, True),
    ]
    assert files_before < set(get_input_files(warehouse.read(KEYED_FACTS)))
    assert "product_id" not in warehouse.read(KEYED_FACTS).columns
    assert to_multiset(star.sales(), "product_key") == {
        (0,): 1,
        (1,): 2,
        (2,): 2,
        (3,): 1,
    }


def test_rerunning_interrupted_or_completed_load_is_idempotent(spark):
    warehouse = Warehouse.scratch(spark)
    tables = batch(spark, ["b", "a", "a"], [])
    with pytest.raises(InterruptedError):
        SurrogateKeyStar(
            FailingWarehouse(spark, warehouse.root, warehouse.database)
        ).load("one", tables)
    for _ in range(2):
        SurrogateKeyStar(warehouse).load("one", tables)
    sales_counts = to_multiset(
        SurrogateKeyStar(warehouse).sales(), "product_key", "product_id"
    )
    assert sales_counts == {(1, "a"): 2, (2, "b"): 1}
