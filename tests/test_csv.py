"""Tests for CSV parsing, validation and export. All malformed input is synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.landing import delivery
from salesmart.landing.records import get_accepted_rows, validate_records, parse_value
from salesmart.schemas import (
    CSV_FILES,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SCHEMAS,
    get_column_names,
)
from salesmart.sources.csv_files import (
    list_delivery,
    read_csv,
    read_delivery,
    read_header,
    read_records,
    split_files,
    write_csv,
)
from salesmart.sources.tables import ParquetSource, read_tables
from tests.awkward import TEXTS
from tests.support import at, to_multiset, make_df
from tests.support import settings as session_settings

tricky_text = st.text(alphabet='a ,"\\\n\r\t#\x00é ﻿￿\U0001f600', max_size=8)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def delivered(spark, table, *lines):
    content = "\n".join([",".join(get_column_names(table)), *lines])
    return make_df(spark, CSV_FILES, [("file.csv", table, content)])


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "int",
            {"40": 40, "40.00": 40, "-007": -7, "+2147483647": 2**31 - 1},
            ["40.5", "2147483648", " 1", "1\n", "1e1", "٣", "1.0.0", "-"],
        ),
        (
            "double",
            {"1": 1.0, "-0.50": -0.5, ".5": 0.5},
            ["1e3", "NaN", "Infinity", "1d", "0x1p3", "$ 1.0", "1,5", ".", "9" * 400],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 00:30:00": at("2024-03-10 00:30")},
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01",
                "2024-01-01T00:00:00",
            ],
        ),
    ],
)
def test_parse_value_enforces_strict_formats(spark, kind, accepted, refused):
    texts = make_df(spark, "text string", [(text,) for text in [*accepted, *refused]])
    values = dict(texts.select("text", parse_value(F.col("text"), kind)).collect())
    assert values == {**accepted, **dict.fromkeys(refused)}


@few_examples
@given(
    st.lists(st.lists(tricky_text, min_size=2, max_size=4), min_size=60, max_size=100)
)
def test_split_files_round_trips_stdlib_csv_output(spark, records):
    content = io.StringIO()
    csv.writer(content, lineterminator="\n").writerows([["header"], *records])
    files = make_df(spark, CSV_FILES, [("file.csv", REVIEWS, content.getvalue())])
    actual = {row.position: row.fields for row in split_files(files).collect()}
    assert actual == dict(enumerate(records, start=1))


def test_parses_very_long_field(spark):
    text = 'say "hi",\n' * 100_000
    files = delivered(spark, REVIEWS, 'r,o,5,,"' + text.replace('"', '""') + '",,')
    [review] = get_accepted_rows(
        validate_records(split_files(files)), REVIEWS
    ).collect()
    assert review.review_comment_message == text


def test_on_disk_and_in_table_files_yield_same_records(spark, awkward_tables, tmp_path):
    [files] = read_tables(spark, awkward_tables, CSV_FILES)
    paths = {}
    for name, table, content in files.collect():
        (tmp_path / table).mkdir(exist_ok=True)
        (tmp_path / table / name).write_bytes(content.encode())
        paths[table] = str(tmp_path / table)

    def collect_outcomes(records):
        fields = F.when(
            ~F.col("reason").eqNullSafe("wrong_field_count"), F.to_json("fields")
        )
        return to_multiset(
            validate_records(records).select(
                "table_name", "reason", "bad_column", fields
            )
        )

    table_outcomes = collect_outcomes(split_files(files))
    assert collect_outcomes(read_delivery(spark, paths)) == table_outcomes

    disk_report = delivery.validate_files(
        list_delivery(spark, paths), read_delivery(spark, paths)
    )
    with_basenames = disk_report.withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    assert to_multiset(with_basenames) == to_multiset(
        delivery.validate_files(files, split_files(files))
    )


def test_file_is_split_across_partitions_when_multiline_is_disabled(spark, tmp_path):
    lines = [
        ",".join(get_column_names(PAYMENTS)),
        *(f"o{n},1,voucher,1,2.5" for n in range(500)),
        "bad",
    ]
    (tmp_path / "payments.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        records = read_delivery(spark, {PAYMENTS: str(tmp_path)}, multi_line=False)
        assert to_multiset(validate_records(records), "reason") == {
            (None,): 500,
            ("wrong_field_count",): 1,
        }
        assert records.rdd.getNumPartitions() > 4


def test_rejected_records_are_quarantined_with_text_and_reason(spark, tmp_path):
    lines = [
        'o,1,"\\N",2.0,9.5',
        "o,1,voucher",
        "",
        "o,1,voucher,two,x",
        'o,1,5" disk,1,1',
    ]
    files = delivered(spark, PAYMENTS, *lines).union(
        make_df(spark, CSV_FILES, [("other.csv", "refunds", "a\nb")])
    )
    target = ParquetSource(spark, str(tmp_path))
    quarantine = str(tmp_path / "quarantine")
    delivery.load_delivery(
        split_files(files), target, quarantine, tables=[PAYMENTS, REVIEWS]
    )

    assert to_multiset(target.read(PAYMENTS)) == to_multiset(
        [("o", 1, None, 2, 9.5), ("o", 1, '5" disk', 1, 1)]
    )
    assert target.read(REVIEWS).isEmpty()
    assert to_multiset(
        spark.read.parquet(quarantine), "record", "reason", "bad_column"
    ) == to_multiset(
        [
            ("o,1,voucher", "wrong_field_count", None),
            ("o,1,voucher,two,x", "bad_value", "payment_installments"),
            ("b", "unknown_table", None),
        ]
    )


def test_product_cleaning_is_idempotent(spark, tmp_path):
    lines = [
        " p ,\\N,1,2,3,40.0,5,6,7",
        "q,None,1,2,3,4,5,6,7",
        "r,toys,1,2,3,\\N,5,6,7",
    ]
    cleaned_df = delivery.filter_complete_products(
        split_files(delivered(spark, PRODUCTS, *lines))
    )
    assert to_multiset(cleaned_df) == to_multiset(
        [(" p ", "\\N", 1, 2, 3, 40, 5, 6, 7)]
    )
    path = write_csv(cleaned_df.select(sorted(cleaned_df.columns)), str(tmp_path))
    reloaded_df = read_records(
        spark.read, path, PRODUCTS, names=read_header(spark, path)
    )
    assert to_multiset(delivery.filter_complete_products(reloaded_df)) == to_multiset(
        cleaned_df
    )


def test_schema_inference_selects_widest_type(spark):
    content = "a,b,c,d\n007,1,1,NA\n-1,1e3,\\N,\n1,2\n"
    inferred = delivery.infer_schemas(make_df(spark, CSV_FILES, [("f", "t", content)]))
    assert to_multiset(
        inferred, "column_name", "inferred_type", "missing_values"
    ) == to_multiset(
        [
            ("a", "integer", 0),
            ("b", "double", 0),
            ("c", "string", 0),
            ("d", "double", 2),
        ]
    )


@few_examples
@given(st.lists(st.tuples(tricky_text, tricky_text), min_size=100, max_size=150))
def test_export_round_trips_all_values_except_empty_strings(
    spark, tmp_path_factory, pairs
):
    texts = [*pairs, *zip(TEXTS, reversed(TEXTS), strict=True)]
    timestamps = at("2024-03-10 00:30"), at("1500-01-01 00:00:00.000001")
    rows = [(a, b, -1, b, a, *timestamps) for a, b in texts]
    rows += [(None,) * 7, tuple(get_column_names(REVIEWS)[:2])]
    reviews = make_df(spark, REVIEWS, rows)
    path = write_csv(reviews, str(tmp_path_factory.mktemp("export")))
    expected = to_multiset(
        [None if value == "" else value for value in row] for row in reviews.collect()
    )
    assert to_multiset(read_csv(spark, path, SCHEMAS[REVIEWS])) == expected

    review_ids = []
    for file in Path(path).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            review_ids += [(record["review_id"],) for record in csv.DictReader(lines)]
    assert to_multiset(review_ids) == to_multiset((row[0] or "",) for row in rows)


def test_strict_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "payments.csv").write_text(
        ",".join(get_column_names(PAYMENTS)) + "\no,1,voucher,two,1\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(spark, str(tmp_path), SCHEMAS[PAYMENTS], multi_line=False).collect()


def test_retry_after_partial_load_is_idempotent(spark, tmp_path, monkeypatch):
    target = ParquetSource(spark, str(tmp_path))
    original_append = ParquetSource.append
    quarantine = str(tmp_path / "quarantine")

    def load(order_id):
        bodies = {
            PAYMENTS: f"{order_id},1,voucher,1,2.5\ntoo,short",
            PRODUCTS: "p,,,,,,,,",
        }
        files = [
            (name, name, f"{','.join(get_column_names(name))}\n{bodies[name]}")
            for name in bodies
        ]
        records = split_files(make_df(spark, CSV_FILES, files))
        ledger = f"{quarantine}/_loaded"
        delivery.load_delivery(
            records, target, quarantine, tables=bodies, ledger=ledger
        )

    def append_or_fail(self, name, rows):
        if name == PRODUCTS:
            raise InterruptedError(name)
        original_append(self, name, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetSource, "append", append_or_fail)
        load("a")
    load("a")
    assert (target.read(PRODUCTS).count(), spark.read.parquet(quarantine).count()) == (
        1,
        1,
    )
    load("b")
    assert to_multiset(target.read(PAYMENTS), "order_id") == to_multiset("ab")
