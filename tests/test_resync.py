"""Test that a resync matches a full load of the new source while minimizing rewrites."""

from datetime import date
from pathlib import Path

import pytest

from salesmart.plans.nightly import run_nightly
from salesmart.plans.resync import differing_keys, resync
from salesmart.schemas import CUSTOMERS, ITEMS, LAKE_TABLES, ORDERS, PRODUCTS, SELLERS
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetSource
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.star.schema import build_star_schema
from tests.awkward import generate_edge_case_rows
from tests.support import to_multiset, make_df, get_input_files, write_tables

ENTITIES = {CUSTOMERS: [("c",)], SELLERS: [("s",)], PRODUCTS: [("p",)]}


class FailingWarehouse(Warehouse):
    def replace_months(self, name, months, df):
        raise InterruptedError


def make_source(spark, source_dir, rows):
    source_dir.mkdir()
    return ParquetSource(spark, write_tables(source_dir, rows))


def sales(**purchases):
    orders = [(order_id, "c", None, ts) for order_id, ts in purchases.items()]
    return {
        **ENTITIES,
        ORDERS: orders,
        ITEMS: [(order_id, "1", "p", "s") for order_id in purchases],
    }


def load_lake_and_warehouse(spark, base_dir, source):
    lake = Lake(spark, str(base_dir / "lake"))
    warehouse = Warehouse(
        spark, str(base_dir / "warehouse"), Warehouse.scratch(spark).database
    )
    run_nightly(source, lake, warehouse, date(2024, 1, 1))
    return lake, warehouse


def assert_matches_full_load(source, lake, warehouse):
    for name in LAKE_TABLES:
        assert to_multiset(lake.read(name)) == to_multiset(source.read(name)), name
    for name, expected_df in build_star_schema(source.snapshot()).items():
        assert to_multiset(warehouse.read(name)) == to_multiset(expected_df), name


def test_resync_recovers_from_failure_before_fact_write(
    spark, awkward_tables, tmp_path
):
    lake, warehouse = load_lake_and_warehouse(
        spark, tmp_path, ParquetSource(spark, awkward_tables)
    )
    source = make_source(spark, tmp_path / "new", generate_edge_case_rows(seed=2))
    with pytest.raises(InterruptedError):
        resync(
            source, lake, FailingWarehouse(spark, warehouse.root, warehouse.database)
        )
    resync(source, lake, warehouse)
    assert_matches_full_load(source, lake, warehouse)


def test_resync_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    old_rows = sales(
        stays="2024-01-05", goes="2024-02-05", moves="2024-03-05", gets_a_date=None
    )
    new_rows = sales(
        stays="2024-01-05", moves="2024-04-05", gets_a_date="2024-04-06", undated=None
    )
    lake, warehouse = load_lake_and_warehouse(
        spark, tmp_path, make_source(spark, tmp_path / "old", old_rows)
    )
    source = make_source(
        spark, tmp_path / "new", {**new_rows, SELLERS: [("s", "01001")]}
    )

    def get_january_files():
        tables = lake.read(ORDERS), lake.read(ITEMS), warehouse.read(FACT_SALES)
        return {
            file
            for df in tables
            for file in get_input_files(df)
            if "=2024-01" in str(file)
        }

    january_files_before = get_january_files()
    resync(source, lake, warehouse)
    assert_matches_full_load(source, lake, warehouse)
    assert (
        get_january_files() == january_files_before and len(january_files_before) == 3
    )

    files_before_rerun = set(Path(tmp_path).rglob("*"))
    resync(source, lake, warehouse)
    assert set(Path(tmp_path).rglob("*")) == files_before_rerun


def test_duplicate_seller_fans_out_facts_for_unchanged_orders(spark, tmp_path):
    rows = sales(old="2020-01-05")
    lake, warehouse = load_lake_and_warehouse(
        spark, tmp_path, make_source(spark, tmp_path / "old", rows)
    )
    source = make_source(spark, tmp_path / "new", {**rows, SELLERS: [("s",), ("s",)]})
    resync(source, lake, warehouse)
    assert to_multiset(warehouse.read(FACT_SALES), "order_id") == {("old",): 2}


def test_checksums_detect_swapped_column_values_and_changed_duplicate_counts(spark):
    schema = "k string, a string, b string"
    old_rows = [
        ("moved", "x", None),
        ("same", "x"),
        (None, "x"),
        (None, "x"),
        (None, "y"),
    ]
    new_rows = [
        ("moved", None, "x"),
        ("same", "x"),
        (None, "x"),
        (None, "y"),
        (None, "y"),
        ("new",),
    ]
    changed_keys_df = differing_keys(
        make_df(spark, schema, old_rows), make_df(spark, schema, new_rows), "k"
    )
    assert to_multiset(changed_keys_df) == to_multiset(
        [("moved", 0), (None, 0), ("new", 1)]
    )
