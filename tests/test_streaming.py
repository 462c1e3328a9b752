"""Tests for streaming jobs with late data, restarts, and batch replay after a failure."""

from __future__ import annotations

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from salesmart.operators import products
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    LAKE_TABLES,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SCHEMAS,
    get_column_names,
)
from salesmart.sources.lake import Lake
from salesmart.sources.tables import FrameSource, ParquetSource
from salesmart.star.facts import sales_facts
from salesmart.streaming.ingest import CsvIngestion, LateOrderRouter, OrderIngestion
from salesmart.streaming.job import csv_arrivals, parquet_arrivals
from salesmart.streaming.reviews import OrderReviewJoin
from salesmart.streaming.sales import HourlySales, SalesFactStream
from salesmart.streaming.sessions import BuyerSessions
from salesmart.streaming.status import OrderStatus, UnshippedAlerts
from salesmart.streaming.tables import AppendTable, UpsertTable
from tests.support import (
    make_arrow_table,
    at,
    to_multiset,
    make_df,
    get_input_files,
    settings,
    unreadable_month,
)


class Inbox:
    """Streaming input directory where each delivery writes one file, read as one micro-batch."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / f"{table}_inbox"
        self.table = table
        self.folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.data"
        if isinstance(rows, str):
            path.write_text(",".join(get_column_names(self.table)) + "\n" + rows)
        else:
            pq.write_table(make_arrow_table(SCHEMAS[self.table], rows), path)
        os.utime(path, (file_index + 1, file_index + 1))

    def stream(self, read_stream=parquet_arrivals):
        return read_stream(self.spark, str(self.folder), self.table, files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run(job, *streams):
    job.start(*streams).awaitTermination()


def run_with_replay(job, *streams):
    """Fail after the next batch is written but before its checkpoint commit, then restart."""

    def handle_and_fail(batch_df, batch_id):
        type(job).handle(job, batch_df, batch_id)
        raise InterruptedError("made to fail")

    job.handle = handle_and_fail
    with pytest.raises(StreamingQueryException, match="made to fail"):
        run(job, *streams)
    del job.handle
    run(job, *streams)


def test_replayed_batch_replaces_first_attempt(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "v string")
    assert table.read().isEmpty()
    for batch_id, value in [(0, "a"), (1, "b"), (1, "c")]:
        table.write(batch_id, make_df(spark, "v string", [(value,)]))
    assert (to_multiset(table.read()), to_multiset(table.read(before=1))) == (
        to_multiset("ac"),
        to_multiset("a"),
    )


def test_compaction_reduces_directories_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", compact_every=2)
    for batch_id in range(7):
        table.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert to_multiset(table.read()) == to_multiset(zip(range(7)))
    assert to_multiset(table.read(before=3)) == to_multiset(zip(range(3)))
    assert len({file.parent for file in get_input_files(table.read())}) == 3


def test_replayed_compaction_preserves_upserts(spark, tmp_path):
    schema = "k string, v int"
    table = UpsertTable(spark, str(tmp_path), schema, key=["k"], compact_every=2)
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", 3), (None, 2)],
        [("b", 4), ("b", 5)],
    ]
    for batch_id in (0, 1, 2, 2):
        table.write(batch_id, make_df(spark, schema, batches[batch_id]))

    assert to_multiset(table.read()) == to_multiset(
        [("a", 3), (None, 2), ("b", 4), ("b", 5)]
    )
    assert to_multiset(table.read(before=2)) == to_multiset(
        [("a", 3), (None, 2), ("b", 1)]
    )
    assert to_multiset(table.find(F.col("v") < 3)) == to_multiset([(None, 2)])
    assert len({file.parent for file in get_input_files(table.read())}) == 2


def test_order_ingestion_deduplicates_regardless_of_lateness(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ORDERS)
    lake = Lake.scratch(spark)
    job = OrderIngestion(lake, str(tmp_path))
    old = ("a", "c", "created", at("2020-01-01"))
    undated = (None, "c", None, None)
    recent = ("b", "c", "created", at("2024-01-01"))
    changed = ("a", "c", "shipped", old[3])
    inbox.deliver([old, old, undated])
    inbox.deliver([recent])
    run(job, inbox.stream())
    inbox.deliver([old, undated, changed])
    run_with_replay(job, inbox.stream())
    assert to_multiset(lake.read(ORDERS), *get_column_names(ORDERS)[:4]) == to_multiset(
        [old, undated, recent, changed]
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ITEMS)
    job = CsvIngestion(spark, str(tmp_path), ITEMS)
    # The malformed records are synthetic test data.
    inbox.deliver('"a\nb",1,p,s,,1.5,\\N\ntoo,short\n')
    run(job, inbox.stream(csv_arrivals))
    inbox.deliver("c,1,p,s,,2,0\nc,1,p,s,,2,0\nd,1,p,s,pending,2,0")
    inbox.deliver("")
    run_with_replay(job, inbox.stream(csv_arrivals))
    assert to_multiset(job.accepted.read(), "order_id", "price") == {
        ("a\nb", 1.5): 1,
        ("c", 2): 2,
    }
    assert to_multiset(job.quarantine.read(), "record", "reason") == to_multiset(
        [("too,short", "wrong_field_count"), ("d,1,p,s,pending,2,0", "bad_value")]
    )


def test_record_with_extreme_field_count_is_quarantined(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ITEMS)
    job = CsvIngestion(spark, str(tmp_path), ITEMS)
    # The malformed records are synthetic test data.
    inbox.deliver(
        "\n".join(["a,1,p,s,,2,0", "," * 21_000, "," * 2_000_000, "b,1,p,s,,2,0"])
    )
    run(job, inbox.stream(csv_arrivals))
    assert to_multiset(job.accepted.read(), "order_id") == to_multiset("ab")
    assert to_multiset(job.quarantine.read(), "reason") == {("wrong_field_count",): 2}


def test_streaming_facts_match_batch_facts(spark, awkward_tables, tmp_path):
    source = ParquetSource(spark, awkward_tables)
    inbox = Inbox(spark, tmp_path, ITEMS)
    job = SalesFactStream(spark, str(tmp_path), source)
    items = source.read(ITEMS).collect()
    inbox.deliver(items[::2])
    run(job, inbox.stream())
    inbox.deliver(items[1::2])
    run_with_replay(job, inbox.stream())
    assert to_multiset(job.facts.read()) == to_multiset(sales_facts(source.snapshot()))


def test_hourly_sales_counts_order_once_across_batches(spark, tmp_path):
    purchase_times = {"a": "2024-03-10 00:10", "b": "2024-03-10 00:59", "undated": None}
    orders = [
        (order_id, "c", "", timestamp) for order_id, timestamp in purchase_times.items()
    ]
    static_tables = {
        ORDERS: make_df(
            spark, ORDERS, [*orders, ("stranger", "?", "", "2020-01-01 05:00")]
        ),
        CUSTOMERS: make_df(
            spark, CUSTOMERS, [{"customer_id": "c", "customer_state": "AV"}]
        ),
    }
    inbox = Inbox(spark, tmp_path, ITEMS)
    job = HourlySales(spark, str(tmp_path), FrameSource(static_tables))
    inbox.deliver(
        {"order_id": order_id, "price": 0.1} for order_id in ("a", "a", "undated", None)
    )
    run(job, inbox.stream())
    assert to_multiset(job.totals.read()) == to_multiset(
        [(at("2024-03-10"), "AV", 2, 1, 0.2)]
    )
    inbox.deliver(
        [{"order_id": "a", "price": 0.1}, {"order_id": "b"}, {"order_id": "stranger"}]
    )
    run_with_replay(job, inbox.stream())
    assert to_multiset(job.totals.read()) == to_multiset(
        [(at("2024-03-10"), "AV", 4, 2, 0.3), (at("2020-01-01 05:00"), None, 1, 1, 0)]
    )


def test_stale_or_duplicate_change_does_not_overwrite_status(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ORDER_CHANGES)
    job = OrderStatus(spark, str(tmp_path))
    shipped = (5, "2024-01-03", "a", "c", "Shipped")
    inbox.deliver([shipped, (6, "2024-01-03", None)])
    run(job, inbox.stream())
    inbox.deliver(
        [shipped, (4, "2024-01-03", "a", "c", "approved"), (9, "2020-01-01", "a")]
    )
    run_with_replay(job, inbox.stream())
    assert to_multiset(job.statuses.read()) == to_multiset(
        [("a", "Shipped", None, at("2020-01-01"), at("2024-01-03"), 3)]
    )


def test_alerts_fire_on_event_time_and_can_be_retracted(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ORDER_CHANGES)
    job = UnshippedAlerts(spark, str(tmp_path))
    order_ids = ["silent", "punctual", "slow"]
    inbox.deliver(
        (i, "2024-01-01", order_id, "c", " Approved")
        for i, order_id in enumerate(order_ids)
    )
    inbox.deliver([(3, "2024-01-06", None)])
    run(job, inbox.stream())
    assert job.alerts().isEmpty()

    inbox.deliver([(4, "2024-01-06 00:00:01", None)])
    run_with_replay(job, inbox.stream())
    assert to_multiset(job.alerts(), "order_id") == to_multiset(zip(order_ids))

    inbox.deliver(
        [
            (5, "2024-01-06", "punctual", "c", "shipped"),
            (6, "2024-01-07", "slow", "c", "canceled"),
        ]
    )
    run(job, inbox.stream())
    assert to_multiset(
        job.alerts(), "order_id", "deadline", "resolved_at"
    ) == to_multiset(
        [
            ("silent", at("2024-01-06"), None),
            ("slow", at("2024-01-06"), at("2024-01-07")),
        ]
    )


def test_review_join_matches_regardless_of_arrival_order(spark, tmp_path):
    def make_order(order_id, timestamp="2024-01-01"):
        return order_id, "c", "", timestamp

    def make_review(order_id, timestamp):
        return f"of {order_id}", order_id, 5, None, None, None, timestamp

    order_inbox = Inbox(spark, tmp_path, ORDERS)
    review_inbox = Inbox(spark, tmp_path, REVIEWS)
    job = OrderReviewJoin(spark, str(tmp_path))
    order_inbox.deliver(
        [make_order("first"), make_order("slow"), make_order("undated", None)]
    )
    review_inbox.deliver([make_review("second", "2024-01-01")])
    run(job, order_inbox.stream(), review_inbox.stream())
    order_inbox.deliver(
        [make_order("second"), make_order("second"), make_order("newest", "2024-03-01")]
    )
    review_inbox.deliver(
        [make_review("first", "2024-01-31"), make_review("slow", "2024-01-31 00:00:01")]
    )
    run_with_replay(job, order_inbox.stream(), review_inbox.stream())

    assert to_multiset(job.outcomes(), "order_id", "review_id") == {
        ("first", "of first"): 1,
        ("second", "of second"): 2,
        ("slow", None): 1,
        ("newest", None): 1,
    }
    assert to_multiset(job.unreviewed(at("2024-03-02")), "order_id") == to_multiset(
        [("slow",)]
    )


def test_late_order_merges_two_sessions(spark, tmp_path):
    def make_order(order_id, customer_id, time):
        return order_id, customer_id, "", f"2024-03-10 {time}"

    def make_session(buyer, start, end, order_count):
        return buyer, at(f"2024-03-10 {start}"), at(f"2024-03-10 {end}"), order_count

    customers_df = make_df(
        spark, CUSTOMERS, [("c", "ann"), ("d", "ann"), ("d", "bo"), ("e", "bo")]
    )
    inbox = Inbox(spark, tmp_path, ORDERS)
    job = BuyerSessions(spark, str(tmp_path), FrameSource({CUSTOMERS: customers_df}))
    unaffected_sessions = [
        make_session("ann", "01:40:01", "01:40:01", 1),
        make_session("bo", "00:20", "00:20", 1),
    ]
    inbox.deliver(
        [
            make_order("a", "c", "00:10"),
            make_order("a", "d", "01:10"),
            make_order("x", "?", "00:40"),
        ]
    )
    inbox.deliver([make_order("b", "c", "01:40:01"), make_order("z", "e", "00:20")])
    run(job, inbox.stream())
    assert to_multiset(job.sessions()) == to_multiset(
        [
            make_session("ann", "00:10", "00:10", 1),
            make_session("ann", "01:10", "01:10", 1),
            *unaffected_sessions,
        ]
    )
    inbox.deliver([make_order("late", "c", "00:40"), make_order("a", "c", "00:10")])
    run_with_replay(job, inbox.stream())
    assert to_multiset(job.sessions()) == to_multiset(
        [make_session("ann", "00:10", "01:10", 2), *unaffected_sessions]
    )


def test_session_update_reads_only_spanned_month_partitions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ORDERS)
    customers_df = make_df(spark, CUSTOMERS, [("c", "ann")])
    job = BuyerSessions(spark, str(tmp_path), FrameSource({CUSTOMERS: customers_df}))
    purchase_times = [
        "2023-06-15",
        "2024-01-31 23:50",
        "2024-02-01 00:15",
        "2024-02-01 00:40",
    ]
    inbox.deliver((timestamp, "c", "", timestamp) for timestamp in purchase_times[:3])
    run(job, inbox.stream())
    inbox.deliver([("last", "c", "", purchase_times[3])])
    with unreadable_month("2023-06", tmp_path) as files:
        assert files
        run(job, inbox.stream())
    isolated_ts, start_ts, _, end_ts = map(at, purchase_times)
    assert to_multiset(job.sessions()) == to_multiset(
        [("ann", isolated_ts, isolated_ts, 1), ("ann", start_ts, end_ts, 3)]
    )


@pytest.mark.parametrize(
    ("stream", "table"), [(SalesFactStream, "facts"), (HourlySales, "totals")]
)
def test_item_batch_reads_only_matching_order_month_partitions(
    spark, tmp_path, stream, table
):
    lake = Lake(spark, str(tmp_path / "lake"))
    inbox = Inbox(spark, tmp_path, ITEMS)
    orders = [("a", "x", "", "2024-01-05"), ("b", "x", "", "2024-05-05")]
    rows_by_table = {
        ORDERS: orders,
        PAYMENTS: [("a",), ("b",)],
        REVIEWS: [("r", "a"), ("r", "b")],
    }
    for name in LAKE_TABLES:
        lake.append(name, make_df(spark, name, rows_by_table.get(name, [("x",)])))
    job = stream(spark, str(tmp_path), lake)
    inbox.deliver([("a", "1", "x", "x")])
    run(job, inbox.stream())
    inbox.deliver([("b", "1", "x", "x")])
    with unreadable_month("2024-01", tmp_path) as files:
        assert files
        run(job, inbox.stream())
    assert {row[0] for row in getattr(job, table).read().collect()} == {
        at(order[3]) for order in orders
    }


def test_review_join_prunes_month_partitions_outside_window(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(products, "LARGE_PRODUCT", 100)
    order_inbox = Inbox(spark, tmp_path, ORDERS)
    review_inbox = Inbox(spark, tmp_path, REVIEWS)
    job = OrderReviewJoin(spark, str(tmp_path))
    order_inbox.deliver(
        [("a", "c", "", "2024-01-05"), *[("a", "c", "", "2024-04-20")] * 30]
    )
    review_inbox.deliver([("old", "a", 5, None, None, None, "2024-01-06")])
    run(job, order_inbox.stream(), review_inbox.stream())
    review_inbox.deliver([("new", "a", 5, None, None, None, "2024-05-05")] * 20)
    with unreadable_month("2024-01", tmp_path) as files:
        assert files
        run(job, order_inbox.stream(), review_inbox.stream())
    assert to_multiset(job.outcomes(), "review_id") == {("old",): 1, ("new",): 600}


def test_orders_for_closed_day_are_diverted(spark, tmp_path):
    def make_orders(**purchase_times):
        return [
            (order_id, "c", "", timestamp)
            for order_id, timestamp in purchase_times.items()
        ]

    inbox = Inbox(spark, tmp_path, ORDERS)
    job = LateOrderRouter(spark, str(tmp_path), grace_days=2)
    inbox.deliver(
        make_orders(
            a="2024-01-01", **dict.fromkeys("bcd", "2024-01-04"), t="2924-01-01"
        )
    )
    run(job, inbox.stream())
    latest_times = dict.fromkeys("fgh", "2024-01-05")
    inbox.deliver(
        make_orders(
            late="2024-01-01 23:59", e="2024-01-02", **latest_times, undated=None
        )
    )
    run_with_replay(job, inbox.stream())

    assert to_multiset(job.on_time.read(), "order_id") == to_multiset("abcdefght")
    assert to_multiset(job.diverted.read(), "order_id", "reason") == to_multiset(
        [("late", "day_closed"), ("undated", "undated")]
    )
    assert to_multiset(job.days().filter("is_closed")) == to_multiset(
        [(date(2024, 1, 1), 1, 1, True), (date(2024, 1, 2), 1, 0, True)]
    )


def test_mistyped_year_does_not_divert_on_time_orders(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, ORDERS)
    job = LateOrderRouter(spark, str(tmp_path))
    orders = [(f"{i}", "c", "", f"2024-03-{1 + i // 20:02d}") for i in range(400)]
    inbox.deliver([*orders[:200], *[("typo", "c", "", "2025-03-05")] * 50])
    inbox.deliver([("alone", "c", "", "2025-03-10")])
    inbox.deliver(orders[200:])
    run(job, inbox.stream())
    assert job.diverted.read().isEmpty() and job.clock.read() == at("2024-03-20")
