"""Test the nightly job against a row-by-row reference model across reruns, failures and backfills."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from salesmart.period import Period
from salesmart.plans.ingest import ingest
from salesmart.plans.load import WAREHOUSE_KEYS, load
from salesmart.plans.nightly import backfill, run_nightly
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    LAKE_KEYS,
    LAKE_TABLES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SCHEMAS,
    SELLERS,
)
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetSource
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.star.facts import sales_facts
from tests.support import (
    to_multiset,
    make_df,
    expected_slice_rows,
    unreadable_month,
    write_tables,
)

DAY = date(2024, 11, 29)


class ReferenceModel:
    """Pure-Python model of the expected lake and warehouse contents."""

    def __init__(self, start):
        self.lake = {name: list(rows) for name, rows in start.items()}
        self.warehouse = self.star(start)

    def ingest(self, batch):
        for name, key in LAKE_KEYS.items():
            existing_keys = {row[key] for row in self.lake[name]}
            self.lake[name] += [
                row for row in batch[name] if row[key] not in existing_keys
            ]

    def load(self, day):
        for name, rows in self.star(expected_slice_rows(self.lake, day, day)).items():
            key_index = 1 if name in ("dim_date", FACT_SALES) else 0
            existing_keys = {row[key_index] for row in self.warehouse[name]}
            self.warehouse[name] += [
                row for row in rows if row[key_index] not in existing_keys
            ]

    def run(self, source, day):
        self.ingest(expected_slice_rows(source, day, day))
        self.load(day)

    @staticmethod
    def star(tables):
        def find_matches(name, row):
            key = LAKE_KEYS[name]
            return [
                other for other in tables[name] if other[key] == row[key] is not None
            ]

        facts = [
            (
                o[PURCHASED_AT],
                o[0],
                i.product_id,
                o.customer_id,
                i.seller_id,
                *i[-2:],
                payment[-1],
            )
            for o in tables[ORDERS]
            for _customer in find_matches(CUSTOMERS, o)
            for i in find_matches(ITEMS, o)
            for _seller in find_matches(SELLERS, i)
            for _product in find_matches(PRODUCTS, i)
            for payment in find_matches(PAYMENTS, o) or [[None]]
            for _review in find_matches(REVIEWS, o) or [None]
        ]
        timestamps = {order[PURCHASED_AT] for order in tables[ORDERS]}
        return {
            "dim_customer": list(set(tables[CUSTOMERS])),
            "dim_seller": list(set(tables[SELLERS])),
            "dim_product": list({product[:4] for product in tables[PRODUCTS]}),
            "dim_date": [(ts, ts and f"{ts:%Y%m%d}") for ts in timestamps],
            FACT_SALES: facts,
        }

    def check_lake(self, lake):
        for name in LAKE_TABLES:
            assert to_multiset(lake.read(name)) == to_multiset(self.lake[name]), name

    def check_warehouse(self, warehouse):
        for name in WAREHOUSE_KEYS:
            columns = ("full_date", "date_id") if name == "dim_date" else ()
            assert to_multiset(warehouse.read(name), *columns) == to_multiset(
                self.warehouse[name]
            ), name


@pytest.fixture(scope="module")
def source(spark, awkward_tables):
    return ParquetSource(spark, awkward_tables)


@pytest.fixture(scope="module")
def source_rows(source):
    return {name: df.collect() for name, df in source.snapshot().items()}


@pytest.fixture
def earlier(spark, source_rows, tmp_path):
    """Return a source snapshot from before 25 November and the model after its initial load."""
    rows = expected_slice_rows(source_rows, date.min, date(2024, 11, 24))
    return ParquetSource(spark, write_tables(tmp_path, rows)), ReferenceModel(rows)


@pytest.fixture
def started(spark, earlier):
    initial_source, model = earlier
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    run_nightly(initial_source, lake, warehouse, DAY)
    return lake, warehouse, model


def test_sales_facts_fan_out_by_items_payments_and_reviews(spark):
    rows = {
        ORDERS: [
            ("o", "c", "canceled"),
            ("unpaid", "c"),
            ("no items", "c"),
            ("stranger", "?"),
        ],
        ITEMS: [
            ("o", "1", "p", "s"),
            ("o", "2", "p", "s"),
            ("o", "3", "p", "unknown seller"),
            ("unpaid", "1", "p", "s"),
            ("stranger", "1", "p", "s"),
        ],
        PAYMENTS: [
            {"order_id": "o", "payment_value": value} for value in (1.0, 1.0, 2.0)
        ],
        REVIEWS: [("r1", "o"), ("r2", "o")],
        CUSTOMERS: [("c",)],
        SELLERS: [("s",)],
        PRODUCTS: [("p",)],
    }
    facts_df = sales_facts({name: make_df(spark, name, rows[name]) for name in rows})
    assert to_multiset(facts_df, "order_id", "total_amount") == {
        ("o", 1): 8,
        ("o", 2): 4,
        ("unpaid", None): 1,
    }


def test_nightly_run_is_idempotent(source, source_rows, started):
    lake, warehouse, model = started
    model.check_warehouse(warehouse)
    initial_fact_count = len(model.warehouse[FACT_SALES])
    model.run(source_rows, DAY)
    assert len(model.warehouse[FACT_SALES]) > initial_fact_count
    for _ in range(2):
        run_nightly(source, lake, warehouse, DAY)
        model.check_lake(lake)
        model.check_warehouse(warehouse)


def test_lookback_loads_orders_from_missed_runs(
    source, source_rows, started, nothing_is_small
):
    lake, warehouse, model = started
    run_nightly(source, lake, warehouse, DAY, lookback_days=1)
    for day in (DAY - timedelta(days=1), DAY):
        model.run(source_rows, day)
    model.check_lake(lake)
    model.check_warehouse(warehouse)


def test_empty_or_already_loaded_day_writes_no_files(source, started):
    lake, warehouse, _ = started

    def list_files():
        return [*Path(lake.root).rglob("*"), *Path(warehouse.root).rglob("*")]

    run_nightly(source, lake, warehouse, DAY)
    files_before = list_files()
    for day in (date(2024, 11, 27), DAY):
        run_nightly(source, lake, warehouse, day)
        assert list_files() == files_before


def test_empty_slice_preserves_schemas(source):
    for name, df in source.slice(Period.parse("1999")).items():
        assert (df.schema, df.count()) == (SCHEMAS[name], 0)


def test_rerun_recovers_from_failure_at_any_stage(
    source, source_rows, started, monkeypatch
):
    lake, warehouse, model = started

    def run_with_write_failure(store_cls, method_name, failing_tables):
        original_write = getattr(store_cls, method_name)

        def write_or_fail(self, name, *args, **kwargs):
            if name in failing_tables:
                raise InterruptedError(name)
            original_write(self, name, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(store_cls, method_name, write_or_fail)
            run_nightly(source, lake, warehouse, DAY)

    facts_before = to_multiset(warehouse.read(FACT_SALES))
    run_with_write_failure(Lake, "append", {ITEMS, CUSTOMERS, PRODUCTS})
    run_with_write_failure(Warehouse, "insert_new", {"dim_product"})
    assert to_multiset(warehouse.read(FACT_SALES)) == facts_before
    run_with_write_failure(Warehouse, "append", {FACT_SALES})
    run_nightly(source, lake, warehouse, DAY)

    model.run(source_rows, DAY)
    model.check_lake(lake)
    model.check_warehouse(warehouse)


def test_backfill_matches_sequential_nightly_runs(source, source_rows, started):
    lake, warehouse, model = started
    days = [date(2024, 11, 25) + timedelta(days=n) for n in range(7)]
    expected = Counter()
    for day in days:
        order_count = len(model.lake[ORDERS])
        fact_count = len(model.warehouse[FACT_SALES])
        model.run(source_rows, day)
        new_facts = model.warehouse[FACT_SALES][fact_count:]
        total_sales = float(sum(Decimal(str(fact[5] or 0)) for fact in new_facts))
        expected[
            day, len(model.lake[ORDERS]) - order_count, len(new_facts), total_sales
        ] += 1

    assert to_multiset(backfill(source, lake, warehouse, days[0], days[-1])) == expected
    rerun_df = backfill(source, lake, warehouse, days[0], days[-1])
    assert to_multiset(rerun_df) == to_multiset((day, 0, 0, 0) for day in days)
    model.check_lake(lake)
    model.check_warehouse(warehouse)


def test_warehouse_catch_up_load_matches_daily_loads(
    spark, source, source_rows, earlier
):
    initial_source, model = earlier
    warehouse = Warehouse.scratch(spark)
    period = Period(date(2024, 11, 25), date(2024, 11, 30))
    load(initial_source, warehouse, period)
    load(source, warehouse, period)
    model.lake = source_rows
    for day in range(25, 31):
        model.load(date(2024, 11, day))
    model.check_warehouse(warehouse)


def test_ingest_restores_missing_table_without_duplicating_others(
    spark, source, source_rows, earlier
):
    initial_source, model = earlier
    lake = Lake.scratch(spark)
    for name in set(LAKE_TABLES) - {PAYMENTS}:
        lake.append(name, initial_source.read(name))
    ingest(source, lake, Period.day(DAY))
    model.lake[PAYMENTS] = []
    model.ingest(source_rows)
    model.check_lake(lake)


def shop(spark, source_dir, **purchases):
    """Build a source from timestamps keyed by order ID, with one item, payment and review per ID."""
    rows = {
        ORDERS: [
            (order_id, "c", "", ts)
            for order_id, timestamps in purchases.items()
            for ts in timestamps
        ],
        ITEMS: [(order_id, "1", "p", "s") for order_id in purchases],
        PAYMENTS: [(order_id,) for order_id in purchases],
        REVIEWS: [("r", order_id) for order_id in purchases],
        CUSTOMERS: [("c",)],
        SELLERS: [("s",)],
        PRODUCTS: [("p",)],
    }
    source_dir.mkdir()
    return ParquetSource(spark, write_tables(source_dir, rows))


def test_nightly_run_prunes_unrelated_month_partitions(spark, tmp_path):
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    initial_purchases = {"a": ["2024-01-05"], "b": ["2024-05-05"]}
    run_nightly(
        shop(spark, tmp_path / "before", **initial_purchases), lake, warehouse, DAY
    )

    current_purchases = {
        **initial_purchases,
        "a": ["2024-01-05", f"{DAY} 09:00"],
        "c": [f"{DAY} 10:00"],
    }
    with unreadable_month("2024-05", lake.root, warehouse.root) as files:
        assert len(files) == 5
        run_nightly(
            shop(spark, tmp_path / "after", **current_purchases), lake, warehouse, DAY
        )
    for df in (
        *map(lake.read, (ORDERS, ITEMS, PAYMENTS, REVIEWS)),
        warehouse.read(FACT_SALES),
    ):
        assert to_multiset(df, "order_id") == to_multiset("abc")


def test_late_arriving_order_for_loaded_day_joins_to_date_dimension(spark, tmp_path):
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    run_nightly(
        shop(spark, tmp_path / "before", a=["2024-11-20 09:00"]), lake, warehouse, DAY
    )
    updated_source = shop(
        spark, tmp_path / "after", a=["2024-11-20 09:00"], b=["2024-11-20 10:00"]
    )
    run_nightly(updated_source, lake, warehouse, DAY, lookback_days=45)
    facts_df = warehouse.read(FACT_SALES)
    assert to_multiset(facts_df, "order_id") == to_multiset("ab")
    assert to_multiset(facts_df, "date_id") == to_multiset(
        warehouse.read("dim_date"), "full_date"
    )
