"""Tests for merges, late-data backfills, compaction, restatement and publishing."""

from pathlib import Path

import pytest

from salesmart.plans import upkeep
from salesmart.plans.publish import ReleaseAuditError, Releases
from salesmart.quality.reconcile import compare_tables
from salesmart.schemas import (
    ITEMS,
    LAKE_TABLES,
    ORDER_CHANGES,
    ORDERS,
    REVIEWS,
    SELLER_CHANGES,
    SELLERS,
)
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetSource
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.star.dimensions import DIM_SELLER
from salesmart.star.schema import STAR_TABLES, build_star_schema
from salesmart.workspace import run_concurrently, materialize
from tests.support import (
    at,
    to_multiset,
    make_failing_df,
    make_df,
    get_input_files,
    unreadable_month,
)


@pytest.fixture(scope="module")
def source(spark, awkward_tables):
    return ParquetSource(spark, awkward_tables)


@pytest.fixture(scope="module")
def star(source):
    return {
        name: materialize(df)
        for name, df in build_star_schema(source.snapshot()).items()
    }


def test_merge_order_changes_is_idempotent(spark):
    lake = Lake.scratch(spark)
    existing_orders = [
        ("moved", "c", "created"),
        *[("same", "c", "shipped")] * 2,
        (None,),
    ]
    lake.append(ORDERS, make_df(spark, ORDERS, existing_orders))
    change_log = [
        (2, "2024-01-01", "moved", "c", "approved"),
        (1, "2024-01-02", "moved", None, "shipped"),
        (3, "2024-01-01", "same", "c", "shipped"),
        (4, "2024-01-01", "new", "c", "created"),
        (5, "2024-01-01", None, "c", "created"),
    ]
    changes_df = make_df(spark, ORDER_CHANGES, change_log)

    first_merge_actions = to_multiset(upkeep.merge_order_changes(lake, changes_df))
    assert first_merge_actions == to_multiset(
        [("moved", "updated"), ("same", "kept"), ("new", "inserted")]
    )
    assert to_multiset(
        upkeep.merge_order_changes(lake, changes_df), "merge_action"
    ) == {("kept",): 3}
    assert to_multiset(
        lake.read(ORDERS), "order_id", "customer_id", "order_status"
    ) == to_multiset(
        [
            ("moved", None, "shipped"),
            ("same", "c", "shipped"),
            ("new", "c", "created"),
            [None] * 3,
        ]
    )


def test_merge_rewrites_only_affected_month_partitions(spark):
    purchase_times = {
        "a": "2024-01-05",
        "b": "2024-01-06",
        "c": "2024-02-05",
        "d": "2024-03-05",
        "e": None,
    }
    lake = Lake.scratch(spark)
    lake.append(
        ORDERS,
        make_df(
            spark,
            ORDERS,
            [(order_id, "", "", ts) for order_id, ts in purchase_times.items()],
        ),
    )
    change_log = [
        (1, "2024-05-01", "a", "", "", "2024-04-05"),
        (2, "2024-05-01", "d", "", "", purchase_times["d"]),
    ]
    files_before = set(get_input_files(lake.read(ORDERS)))

    with unreadable_month("2024-02", lake.root):
        upkeep.merge_order_changes(lake, make_df(spark, ORDER_CHANGES, change_log))
    [january_file] = files_before - set(get_input_files(lake.read(ORDERS)))
    assert january_file.parent.name.endswith("2024-01")
    assert list(map(Path, lake.superseded(ORDERS))) == [january_file.parent]

    lake.append(ORDERS, make_df(spark, ORDERS, [("f", "", "", purchase_times["c"])]))
    upkeep.merge_order_changes(
        lake, make_df(spark, ORDER_CHANGES, [(3, "2024-05-01", "c")])
    )
    purchase_times |= {"a": "2024-04-05", "f": purchase_times["c"], "c": None}
    expected = to_multiset(
        (order_id, ts and at(ts)) for order_id, ts in purchase_times.items()
    )
    assert (
        to_multiset(lake.read(ORDERS), "order_id", "order_purchase_timestamp")
        == expected
    )


def test_seller_merge_is_not_overwritten_by_stale_change_or_daily_load(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        DIM_SELLER, make_df(spark, SELLERS, [("s", "1"), ("s", "2"), ("t", "3")])
    )
    for change in [(2, "2024-02-01", "s", "newer"), (1, "2024-01-01", "s", "older")]:
        upkeep.merge_seller_changes(warehouse, make_df(spark, SELLER_CHANGES, [change]))
    warehouse.insert_new(
        DIM_SELLER, make_df(spark, SELLERS, [("s", "4"), ("u", "5")]), "seller_id"
    )
    columns = "seller_id", "seller_zip_code_prefix", "last_changed_at"
    assert to_multiset(warehouse.read(DIM_SELLER), *columns) == to_multiset(
        [("s", "newer", at("2024-02-01")), ("t", "3", None), ("u", "5", None)]
    )


def test_late_reviews_are_appended_once(spark):
    lake = Lake.scratch(spark)
    orders = [("o", "c", "", "2024-01-03"), ("o", "c", "", "2024-01-01 23:00"), (None,)]
    lake.append(ORDERS, make_df(spark, ORDERS, orders))
    lake.append(REVIEWS, make_df(spark, REVIEWS, [("known", "o")]))
    late_review = ("late", "o", 5, None, None, None, "2024-01-11 01:00")
    rows = [
        ("known", "o"),
        ("known", "o", 1),
        late_review,
        late_review,
        ("stray", "?"),
        ("no order", None),
    ]
    reviews_df = make_df(spark, REVIEWS, rows)

    appended_df = upkeep.catch_up_reviews(lake, reviews_df)
    assert to_multiset(appended_df, "review_id", "days_after_purchase") == to_multiset(
        [("known", None), ("late", 10)]
    )
    assert upkeep.catch_up_reviews(lake, reviews_df).isEmpty()
    assert lake.read(REVIEWS).count() == 3


def test_compaction_deduplicates_and_reduces_file_count_but_retains_old_files(
    spark, source
):
    lake = Lake.scratch(spark)
    for _ in range(2):
        run_concurrently(
            spark, lambda name: lake.append(name, source.read(name)), LAKE_TABLES
        )
    old_files = {name: get_input_files(lake.read(name)) for name in LAKE_TABLES}

    upkeep.compact_lake(lake)
    for name, files in old_files.items():
        assert to_multiset(lake.read(name)) == to_multiset(
            set(to_multiset(source.read(name)))
        )
        assert len(get_input_files(lake.read(name))) < len(files)
        assert all(file.exists() for file in files)
    assert upkeep.compact_lake(lake).filter("rows_before <> rows_after").isEmpty()


def test_restate_month_is_idempotent(spark, source, star):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(FACT_SALES, star[FACT_SALES])
    upkeep.restate_month(source, warehouse, "2024-11")
    first_run_rows = to_multiset(warehouse.read(FACT_SALES))
    upkeep.restate_month(source, warehouse, "2024-11")
    assert (
        to_multiset(warehouse.read(FACT_SALES))
        == first_run_rows
        < to_multiset(star[FACT_SALES])
    )


@pytest.mark.parametrize("month", ["2024", "2024-11-01"])
def test_restate_month_rejects_invalid_month_format(spark, source, month):
    with pytest.raises(ValueError):
        upkeep.restate_month(source, Warehouse.scratch(spark), month)


def test_reconciliation_counts_missing_and_extra_rows_including_duplicates(spark):
    source_tables = {ITEMS: make_df(spark, ITEMS, [("a",), ("a",), ("b",), (None,)])}
    target_tables = {
        ITEMS: make_df(spark, ITEMS, [("a",), ("B",), (None,), (None,), (None,)])
    }
    assert to_multiset(compare_tables(source_tables, target_tables)) == to_multiset(
        [(ITEMS, 4, 5, 2, 3)]
    )


def count_table_rows(tables):
    return {name: tables[name].count() for name in STAR_TABLES}


def test_failed_or_rejected_releases_are_not_visible_to_readers(spark, star, tmp_path):
    releases = Releases(spark, str(tmp_path))
    releases.publish(star)
    with pytest.raises(Exception, match="made to fail"):
        releases.publish({**star, FACT_SALES: make_failing_df(star[FACT_SALES])})
    with pytest.raises(ReleaseAuditError, match="dim_seller lacks"):
        releases.publish({**star, DIM_SELLER: star[DIM_SELLER].limit(1)})
    with pytest.raises(ReleaseAuditError, match="shrank"):
        releases.publish({**star, FACT_SALES: star[FACT_SALES].limit(1)})
    assert count_table_rows(releases.read()) == count_table_rows(star)


def test_reads_are_snapshot_isolated_and_rollback_restores_all_tables(
    spark, star, tmp_path
):
    releases = Releases(spark, str(tmp_path))
    doubled_tables = {name: df.union(df) for name, df in star.items()}
    releases.publish(star)
    snapshot = releases.read()
    releases.publish(doubled_tables)
    assert (count_table_rows(snapshot), count_table_rows(releases.read())) == (
        count_table_rows(star),
        count_table_rows(doubled_tables),
    )
    releases.roll_back()
    assert count_table_rows(releases.read()) == count_table_rows(star)
