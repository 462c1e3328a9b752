"""Test versioned folders, the shared checkpoint directory, and lake and warehouse storage."""

import shutil
from contextlib import suppress
from dataclasses import replace
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.files import VersionedFolder
from salesmart.period import Period
from salesmart.schemas import ITEMS, ORDERS, PURCHASED_AT, SCHEMAS, SELLERS
from salesmart.sources.lake import ORDER_INDEX, Lake
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.workspace import run_concurrently, materialize, get_shared_folder, tidy
from tests.support import to_multiset, make_failing_df, make_df, get_input_files


def test_version_becomes_current_only_after_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.current() is None
    with folder.new_version() as first_version:
        Path(first_version).mkdir()
        assert folder.current() is None
    with pytest.raises(OSError), folder.new_version() as failed_version:
        Path(failed_version).mkdir()
        raise OSError("disk full")
    assert folder.current() == first_version

    with folder.new_version() as third_version:
        Path(third_version).mkdir()
    assert (folder.current(), folder.superseded()) == (
        third_version,
        [first_version, failed_version],
    )
    assert folder.roll_back() == first_version == folder.current()
    with pytest.raises(FileNotFoundError):
        folder.roll_back()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///work"


def test_tidy_deletes_only_files_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with tidy(spark):
        scoped_dfs = run_concurrently(
            spark, lambda size: materialize(spark.range(size)), [1, 2]
        )
        files = [file for df in scoped_dfs.values() for file in get_input_files(df)]
        assert all(
            file.is_relative_to(get_shared_folder(spark)) and file.exists()
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_lake_partitions_orders_by_month_and_keeps_null_timestamps(spark):
    timestamps = ["2024-03-10 00:30", "2024-04-01 00:00", None]
    orders_df = make_df(
        spark, ORDERS, [{"order_id": "a", PURCHASED_AT: ts} for ts in timestamps]
    )
    lake = Lake.scratch(spark)
    lake.append(ORDERS, orders_df)
    assert lake.read(ORDERS).schema == SCHEMAS[ORDERS]
    assert to_multiset(lake.read(ORDERS)) == to_multiset(orders_df)
    assert len({file.parent for file in get_input_files(lake.read(ORDERS))}) == 3


def test_empty_append_creates_lake_table_with_schema(spark):
    lake = Lake.scratch(spark)
    lake.append(ORDERS, make_df(spark, ORDERS))
    assert lake.has(ORDERS) and not lake.is_complete()
    assert (lake.read(ORDERS).schema, lake.read(ORDERS).count()) == (SCHEMAS[ORDERS], 0)


@pytest.mark.parametrize("store", [Lake.scratch, Warehouse.scratch])
def test_failed_replace_preserves_existing_rows(spark, store):
    store = store(spark)
    sellers_df = make_df(spark, SELLERS, [("a",), ("b",)])
    store.replace(SELLERS, sellers_df)
    with pytest.raises(Exception, match="made to fail"):
        store.replace(SELLERS, make_failing_df(store.read(SELLERS)))
    assert to_multiset(store.read(SELLERS)) == to_multiset(sellers_df)
    store.replace(SELLERS, store.read(SELLERS).filter("seller_id = 'a'"))
    assert to_multiset(store.read(SELLERS), "seller_id") == to_multiset([("a",)])


@pytest.mark.parametrize("store", [Lake.scratch, Warehouse.scratch])
def test_append_ignores_uncommitted_files_from_killed_application(spark, store):
    store = store(spark)
    store.append(SELLERS, make_df(spark, SELLERS, [("a",)]).coalesce(1))
    [file] = get_input_files(store.read(SELLERS))
    stale_task_dir = (
        file.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-00000-left-over.parquet").write_bytes(file.read_bytes())

    store.append(SELLERS, make_df(spark, SELLERS, [("b",)]))
    assert to_multiset(store.read(SELLERS), "seller_id") == to_multiset("ab")


def test_replace_keeps_backup_of_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE inherited LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("inherited.numbers")
    warehouse = Warehouse(spark, str(tmp_path), "inherited")
    warehouse.replace("numbers", spark.range(1).withColumn("more", F.lit(1)))
    row_counts = [
        warehouse.read(t.name).count() for t in spark.catalog.listTables("inherited")
    ]
    assert (warehouse.read("numbers").count(), sorted(row_counts)) == (1, [1, 3])


def test_append_supports_legacy_unpartitioned_fact_table(spark, tmp_path):
    schema = "date_id timestamp_ntz, order_id string"
    spark.sql(f"CREATE DATABASE unpartitioned LOCATION '{tmp_path}'")
    make_df(spark, schema, [("2024-01-05", "a")]).write.saveAsTable(
        f"unpartitioned.{FACT_SALES}"
    )
    warehouse = Warehouse(spark, str(tmp_path), "unpartitioned")
    february_df = make_df(spark, schema, [("2024-02-05", "b")])
    warehouse.append(FACT_SALES, february_df)
    assert to_multiset(warehouse.read(FACT_SALES), "order_id") == to_multiset("ab")
    assert to_multiset(
        warehouse.read_period(FACT_SALES, Period.parse("2024-02"))
    ) == to_multiset(february_df)
    with pytest.raises(ValueError, match="rebuild"):
        warehouse.replace_month(FACT_SALES, "2024-02", february_df)


def test_hive_compatible_timestamps_are_stored_in_utc_and_round_trip(spark):
    timestamps = [
        "2024-03-10 00:30:00.000001",
        "2024-04-01 00:00",
        "9999-12-31 23:59:59.999999",
        None,
    ]
    facts_df = make_df(spark, "date_id timestamp_ntz, order_id string", zip(timestamps))
    warehouse = replace(Warehouse.scratch(spark), hive_compatible=True)
    for _ in range(2):
        warehouse.append(FACT_SALES, facts_df)
    assert to_multiset(warehouse.read(FACT_SALES)) == to_multiset(
        facts_df
    ) + to_multiset(facts_df)

    warehouse.replace_month(
        FACT_SALES, "2024-04", facts_df.filter("month(date_id) = 4")
    )
    april_df = spark.table(warehouse.table_name(FACT_SALES)).filter(
        "purchase_month = '2024-04'"
    )
    assert to_multiset(april_df.select(F.unix_seconds("date_id"))) == to_multiset(
        [(1_711_929_600,)]
    )


def test_insert_new_never_updates(spark):
    warehouse = Warehouse.scratch(spark)
    schema = "id string, city string"
    warehouse.insert_new(
        "places", make_df(spark, schema, [("a", "old"), (None, "x")]), "id"
    )
    batch_df = make_df(
        spark, schema, [("a", "new"), ("b", "one"), ("b", "two"), (None, "x")]
    )
    warehouse.insert_new("places", batch_df, "id")
    expected = to_multiset(
        [("a", "old"), ("b", "one"), ("b", "two"), (None, "x"), (None, "x")]
    )
    assert to_multiset(warehouse.read("places")) == expected
    warehouse.insert_new("places", batch_df, "id", match_nulls=True)
    assert to_multiset(warehouse.read("places")) == expected


def test_replace_month_affects_only_target_partition_and_allows_appends(spark):
    def make_facts_df(*rows):
        return make_df(spark, "date_id timestamp_ntz, order_id string", rows)

    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        FACT_SALES, make_facts_df(("2024-01-05", "a"), ("2024-02-05", "b"), (None, "c"))
    )
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(warehouse.root).rglob("*.parquet")
    }
    warehouse.replace_month(FACT_SALES, "2024-02", make_facts_df(("2024-02-06", "d")))
    warehouse.replace_month(FACT_SALES, "2024-03", make_facts_df(("2024-03-06", "e")))
    warehouse.append(FACT_SALES, make_facts_df(("2024-02-07", "f")))

    assert to_multiset(warehouse.read(FACT_SALES), "order_id") == to_multiset("acdef")
    assert to_multiset(
        warehouse.read_period(FACT_SALES, Period.parse("2024-02")), "order_id"
    ) == to_multiset("df")
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        Warehouse.scratch(spark).has("x`; SELECT 1")


def test_reading_missing_table_raises(spark):
    with pytest.raises(FileNotFoundError):
        Lake.scratch(spark).read(ORDERS)
    with pytest.raises(PySparkException):
        Warehouse.scratch(spark).read(FACT_SALES)


@pytest.mark.parametrize(
    ("name", "new_schema"),
    [
        (FACT_SALES, "order_id string, date_id timestamp_ntz"),
        ("widened", "order_id string, date_id timestamp_ntz, added int"),
        ("retyped", "order_id string, date_id string"),
    ],
)
def test_replace_interrupted_after_any_statement_loses_no_rows(
    spark, monkeypatch, name, new_schema
):
    old_df = make_df(
        spark, "order_id string, date_id timestamp_ntz", [("a", "2024-01-05")]
    )
    new_df = make_df(spark, new_schema, [("b", "2024-02-05")])
    original_sql = spark.sql
    for fail_after in count(1):
        warehouse, executed = Warehouse.scratch(spark), []
        warehouse.replace(name, old_df)

        def run_sql_with_failure(
            statement, executed=executed, fail_after=fail_after, **kwargs
        ):
            executed.append(original_sql(statement, **kwargs))
            if len(executed) == fail_after:
                raise InterruptedError(statement)

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(spark, "sql", run_sql_with_failure)
            warehouse.replace(name, new_df)
        order_ids = to_multiset(warehouse.read(name), "order_id")
        assert order_ids in (to_multiset("a"), to_multiset("b"))
        warehouse.append(name, materialize(warehouse.read(name)))
        assert (
            to_multiset(spark.table(warehouse.table_name(name)), "order_id")
            == order_ids + order_ids
        )
        warehouse.replace(name, new_df)
        assert to_multiset(warehouse.read(name)) == to_multiset(new_df)
        if len(executed) < fail_after:
            break


def test_order_items_are_found_across_partitions_with_or_without_index(spark, tmp_path):
    def make_items_df(*order_ids):
        return make_df(spark, ITEMS, zip(order_ids))

    lake = Lake(spark, str(tmp_path / "lake"))
    with lake.folder(ITEMS).new_version() as unpartitioned_path:
        make_items_df("a").write.parquet(unpartitioned_path)
    lake.append(ITEMS, make_items_df("a"))
    orders = [("a", "", "", "2024-01-05"), ("b", "", "", "2024-02-05")]
    lake.append(ORDERS, make_df(spark, ORDERS, orders))
    lake.append(ITEMS, make_items_df("a", "b"))
    lake.replace(ORDERS, make_df(spark, ORDERS, [("a", "", "", "2024-03-05")]))
    assert to_multiset(
        lake.around(make_items_df("a")).read(ITEMS), "order_id"
    ) == to_multiset("aaa")

    shutil.copytree(
        lake.root, tmp_path / "copy", ignore=shutil.ignore_patterns(ORDER_INDEX)
    )
    lake_copy = Lake(spark, str(tmp_path / "copy"))
    assert to_multiset(
        lake_copy.around(make_items_df("a")).read(ITEMS), "order_id"
    ) == to_multiset("aaab")
    lake_copy.append(ORDERS, make_df(spark, ORDERS))
    assert to_multiset(
        lake_copy.around(make_items_df("a")).read(ITEMS), "order_id"
    ) == to_multiset("aaa")
