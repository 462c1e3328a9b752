"""Tests that jobs minimise shuffling when no table is small enough to broadcast."""

import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from salesmart.exports.documents import build_order_documents
from salesmart.exports.pseudonyms import export_pseudonymised, read_exported_sales
from salesmart.graphs.baskets import Baskets
from salesmart.graphs.products import copurchase_rank
from salesmart.models import recommendations
from salesmart.operators import sieve
from salesmart.operators.slicing import slice_orders
from salesmart.period import Period
from salesmart.plans.curate import split_trusted
from salesmart.plans.ingest import ingest_snapshot
from salesmart.plans.nightly import backfill, run_nightly
from salesmart.plans.publish import Releases
from salesmart.plans.resync import changed_rows, differing_keys
from salesmart.plans.surrogates import SurrogateKeyStar
from salesmart.plans.upkeep import compact_lake
from salesmart.schemas import (
    BUYER_ID,
    CUSTOMERS,
    ITEMS,
    LAKE_TABLES,
    ORDERS,
    PURCHASED_AT,
    SCHEMAS,
    SELLERS,
)
from salesmart.sources.lake import Lake
from salesmart.sources.tables import FrameSource, ParquetSource
from salesmart.sources.warehouse import Warehouse
from salesmart.star.dimensions import customer_dimension
from salesmart.star.facts import sales_facts
from salesmart.star.schema import build_star_schema
from salesmart.streaming.ingest import CsvIngestion
from salesmart.streaming.job import csv_arrivals
from salesmart.streaming.sales import SalesFactStream
from salesmart.workspace import materialize
from tests.support import (
    to_multiset,
    get_parquet_codecs,
    make_df,
    settings,
    count_shuffled_values,
    shuffles_of_writes,
    expected_slice_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("nothing_is_small")

ROW_COUNT = 1_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return seven tables whose rows join one-to-one."""

    def make_row(name, index):
        values = {"string": str(index), "timestamp_ntz": "2024-01-01"}
        return tuple(
            values.get(column.dataType.simpleString(), index)
            for column in SCHEMAS[name]
        )

    rows = {
        name: [make_row(name, index) for index in range(ROW_COUNT)]
        for name in LAKE_TABLES
    }
    return ParquetSource(
        spark, write_tables(tmp_path_factory.mktemp("linked"), rows)
    ).snapshot()


@pytest.fixture(scope="module")
def one_later(tables):
    """Return the same tables, with order 7 purchased a month after the others."""
    purchased_at = F.expr(
        f"if(order_id = '7', timestamp_ntz'2024-02-01', {PURCHASED_AT})"
    )
    return {**tables, ORDERS: tables[ORDERS].withColumn(PURCHASED_AT, purchased_at)}


@pytest.mark.parametrize("words", [1, sieve._WORDS])
def test_bloom_operators_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    keys = [(None,), *((str(i),) for i in range(300))]
    df = make_df(spark, "id string", keys + keys[:150])
    keys_df = make_df(spark, "id string", keys[:100])
    assert to_multiset(sieve.bloom_semi_join(df, keys_df, "id")) == to_multiset(
        keys[:100] * 2
    )
    assert to_multiset(sieve.bloom_anti_join(df, keys_df, "id")) == to_multiset(
        keys[100:] + keys[100:150]
    )
    assert to_multiset(
        sieve.reduce_duplicate_keys(df, "id", lambda subset: subset.distinct())
    ) == to_multiset(keys)


def test_table_diff_avoids_shuffling_unchanged_rows(tables):
    before = tables[ITEMS]
    after = tables[ITEMS].filter("order_id != '7'")
    with shuffles_of_writes() as shuffled:
        assert to_multiset(differing_keys(before, after, "order_id")) == {("7", -1): 1}
    assert shuffled["order_id"] < 10
    changes = changed_rows(before, after, by="order_id")
    assert to_multiset(changes) == to_multiset(changed_rows(before, after))
    assert count_shuffled_values(changes)["price"] == 1


def test_extra_rank_iterations_do_not_shuffle_product_ids(tables):
    baskets = Baskets.of(
        tables[ITEMS].withColumn("order_id", F.substring("order_id", 1, 2))
    )
    shuffled_id_counts = []
    for iterations in (1, 2):
        with shuffles_of_writes() as shuffled:
            ranks = copurchase_rank(baskets, iterations)
        shuffled_id_counts.append(
            (shuffled + count_shuffled_values(ranks))["product_id"]
        )
    assert shuffled_id_counts[0] == shuffled_id_counts[1]


def test_skewed_recommendation_join_key_is_spread_across_partitions(spark, tables):
    buyer_keys = tables[CUSTOMERS].select(
        BUYER_ID, F.expr("string(null) AS cue"), F.lit(2).alias("depth")
    )
    rankings = make_df(
        spark, "cue string, place bigint", [(None, rank) for rank in range(3)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        candidates = recommendations._get_top_candidates(buyer_keys, rankings)
        partition_sizes = to_multiset(candidates.select(F.spark_partition_id()))
    assert (
        partition_sizes.total() == 2 * ROW_COUNT
        and max(partition_sizes.values()) < 1.2 * ROW_COUNT
    )


def test_large_slice_returns_expected_rows(spark, awkward_tables):
    snapshot = ParquetSource(spark, awkward_tables).snapshot()
    period = Period.parse("2024")
    rows = {name: table.collect() for name, table in snapshot.items()}
    actual = slice_orders(snapshot, period.contains(PURCHASED_AT), large=True)
    for name, expected in expected_slice_rows(rows, period.first, period.last).items():
        assert expected and to_multiset(actual[name]) == to_multiset(expected)


def test_large_slice_does_not_shuffle_selected_rows(tables):
    with shuffles_of_writes() as shuffled:
        items = slice_orders(tables, F.col("order_id") != "7", large=True)[ITEMS]
    assert (shuffled + count_shuffled_values(items))["price"] == 1
    assert items.count() == ROW_COUNT - 1


def test_sales_facts_shuffles_items_and_orders_once(tables):
    """Items are shuffled a second time only if the sellers table is too large to broadcast."""
    assert count_shuffled_values(sales_facts(tables))["price"] == 2 * ROW_COUNT
    shuffled = count_shuffled_values(
        sales_facts({**tables, SELLERS: F.broadcast(tables[SELLERS])})
    )
    assert shuffled["price"] == shuffled[PURCHASED_AT] == ROW_COUNT


def test_release_uses_zstd_compression(spark, tables, tmp_path):
    Releases(spark, str(tmp_path)).publish(build_star_schema(tables))
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}


def test_item_micro_batch_shuffles_only_matching_payments(spark, tables, tmp_path):
    job = SalesFactStream(spark, str(tmp_path), FrameSource(tables))
    with shuffles_of_writes() as shuffled:
        job.handle(tables[ITEMS].filter("price < 10"), 0)
    assert shuffled["payment_value"] == job.facts.read().count() == 10


def test_order_documents_shuffle_items_once(tables):
    shuffled = count_shuffled_values(build_order_documents(tables))
    assert shuffled["price"] + shuffled["items"] == ROW_COUNT


def test_curation_does_not_shuffle_valid_rows(tables):
    parents = {"order_id": tables[ORDERS].filter("order_id != '7'")}
    with shuffles_of_writes() as shuffled:
        valid_df, rejected_df = split_trusted(
            tables[ITEMS], ["order_id", "order_item_id"], parents
        )
    assert (shuffled + count_shuffled_values(valid_df))["price"] < 10
    assert valid_df.count() == ROW_COUNT - 1 and to_multiset(
        rejected_df, "order_id", "outcome"
    ) == {("7", "orphan"): 1}


def test_exported_items_use_zstd_and_are_shuffled_once(spark, tables, tmp_path):
    # Dummy secret for testing only.
    path = export_pseudonymised(tables, str(tmp_path), "made-up")
    assert count_shuffled_values(read_exported_sales(spark, path))["price"] == ROW_COUNT
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}


def test_small_surrogate_key_load_shuffles_only_matching_customers(spark, tables):
    star = SurrogateKeyStar(Warehouse.scratch(spark))
    with shuffles_of_writes() as shuffled:
        star.load("small", {**tables, ITEMS: tables[ITEMS].filter("price < 10")})
    assert shuffled["customer_city"] <= 10
    assert star.sales().filter("customer_city = customer_id").count() == 10


def test_snapshot_ingestion_does_not_shuffle_existing_rows(spark, tables, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(ITEMS, tables[ITEMS].filter("order_id != '7'"))
    with shuffles_of_writes() as shuffled:
        ingest_snapshot(FrameSource(tables), lake)
    assert shuffled["price"] < 10 and lake.read(ITEMS).count() == ROW_COUNT
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}


def test_small_csv_files_use_lower_max_columns_without_data_loss(
    spark, tmp_path, monkeypatch
):
    column_limits = []
    original_options = DataStreamReader.options

    def spy_options(reader, **kwargs):
        column_limits.append(kwargs["maxColumns"])
        return original_options(reader, **kwargs)

    monkeypatch.setattr(DataStreamReader, "options", spy_options)
    (inbox := tmp_path / "inbox").mkdir()
    # The malformed records are synthetic test data.
    for name, size in {"a.csv": 119_999, "b.csv": 120_000, "c.csv.gz": 500_000}.items():
        content = f"header\n{name[0]},1,p,s,,2,0\n".ljust(size, ",").encode()
        (inbox / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    job = CsvIngestion(spark, str(tmp_path), ITEMS)
    job.start(csv_arrivals(spark, str(inbox), ITEMS)).awaitTermination()
    assert to_multiset(job.accepted.read(), "order_id") == to_multiset("abc")
    assert to_multiset(job.quarantine.read(), "reason") == {("wrong_field_count",): 3}
    assert min(column_limits) < 2**17


def test_compaction_shuffles_rows_only_for_partitioning(spark, tables):
    lake = Lake.scratch(spark)
    ingest_snapshot(FrameSource(tables), lake)
    with shuffles_of_writes() as shuffled:
        compact_lake(lake)
    assert (shuffled["order_status"], shuffled["price"]) == (ROW_COUNT, 2 * ROW_COUNT)


def test_initial_load_uses_zstd_for_lake_and_warehouse(spark, tables):
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    run_nightly(FrameSource(tables), lake, warehouse, date(2024, 1, 1))
    assert (
        get_parquet_codecs(lake.root) == get_parquet_codecs(warehouse.root) == {"ZSTD"}
    )


@pytest.mark.parametrize("key", ["customer_id", "product_id"])
def test_single_null_join_key_does_not_match(tables, key):
    null_key_tables = {
        name: df.replace("7", None, key)
        for name, df in tables.items()
        if key in df.columns
    }
    assert sales_facts({**tables, **null_key_tables}).count() == ROW_COUNT - 1


def test_daily_slice_too_large_to_broadcast_shuffles_only_matching_rows(one_later):
    with shuffles_of_writes() as shuffled:
        daily_slice = FrameSource(one_later).slice(
            Period.parse("2024-02-01"), stored=True
        )
    assert max(shuffled.values()) < ROW_COUNT / 10
    assert [df.count() for df in daily_slice.values()] == [1] * len(LAKE_TABLES)


def test_bloom_prefilter_keeps_matches_when_key_types_differ(spark):
    table = make_df(spark, "id bigint", [(1,)])
    batch = make_df(spark, "id int", [(1,)])
    assert to_multiset(sieve.bloom_prefilter(table, batch, "id")) == {(1,): 1}


def test_backfill_does_not_shuffle_existing_keys(spark, one_later):
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    initial_tables = {name: df.filter(df[0] != "7") for name, df in one_later.items()}
    start_date = date(2024, 1, 31)
    end_date = date(2024, 2, 1)
    run_nightly(FrameSource(initial_tables), lake, warehouse, start_date)
    with shuffles_of_writes() as shuffled:
        report = backfill(FrameSource(one_later), lake, warehouse, start_date, end_date)
    assert max(shuffled.values()) < ROW_COUNT / 2
    assert to_multiset(report) == to_multiset(
        [(start_date, 0, 0, 0.0), (end_date, 1, 1, 7.0)]
    )


def test_large_slice_shuffles_order_ids_once(tables):
    with shuffles_of_writes() as shuffled:
        slice_orders(tables, F.lit(True), large=True)
    assert shuffled["order_id"] == 4 * ROW_COUNT


def test_dimension_shuffles_only_duplicate_rows(tables):
    customers = tables[CUSTOMERS].replace("7", None)
    dimension = customer_dimension(
        customers.union(customers.filter("customer_id IS NULL"))
    )
    assert count_shuffled_values(dimension)["customer_city"] < 10
    assert to_multiset(dimension) == to_multiset(customers)


def test_large_order_detection_does_not_shuffle_small_order_ids(tables, monkeypatch):
    shuffled_id_counts = []
    original_take = type(tables[ORDERS]).take

    def spy_take(df, num):
        shuffled_id_counts.append(count_shuffled_values(df)["order_id"])
        return original_take(df, num)

    monkeypatch.setattr(type(tables[ORDERS]), "take", spy_take)
    sales_facts(tables)
    assert shuffled_id_counts == [0]


def test_sales_facts_shuffles_items_of_high_volume_sellers_once(spark, tables):
    """The 100 seller IDs include one unmatched, one null and one duplicated ID."""
    seller_id = F.expr("string(nullif(int(price) % 100, 1))")
    items = materialize(tables[ITEMS].withColumn("seller_id", seller_id))
    seller_rows = [(None,), ("2",), *((str(i),) for i in range(2, 100))]
    sellers = materialize(make_df(spark, SELLERS, seller_rows).coalesce(1))
    facts = sales_facts({**tables, ITEMS: items, SELLERS: sellers})
    assert count_shuffled_values(facts)["price"] < 1.1 * ROW_COUNT
    assert to_multiset(facts, "seller_id") == to_multiset(seller_rows[1:] * 10)
