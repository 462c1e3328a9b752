"""Tests that verify exported file contents independently of the export readers."""

import hmac
import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.exports import pseudonyms
from salesmart.exports.documents import (
    build_order_documents,
    read_documents,
    write_documents,
)
from salesmart.files import VersionedFolder
from salesmart.schemas import (
    BUYER_ID,
    COMMENT_COLUMNS,
    CUSTOMERS,
    ITEMS,
    LAKE_TABLES,
    ORDERS,
    REVIEWS,
)
from salesmart.sources.tables import ParquetSource
from tests.support import to_multiset, make_df

# All secrets in this module are dummy test values.
SECRET = "made-up"
ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def keyed_hash(text, secret=SECRET):
    return (
        None
        if text is None
        else hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()
    )


def areas_by_prefix(customers, min_buyers):
    areas = {}
    for length in range(5, 0, -1):
        groups = defaultdict(list)
        for row in customers:
            prefix = row.customer_zip_code_prefix or ""
            if prefix not in areas and len(prefix) >= length:
                groups[prefix[:length]].append(row)
        for area, rows in groups.items():
            if len({row[BUYER_ID] for row in rows} - {None}) >= min_buyers:
                areas |= {row.customer_zip_code_prefix: area for row in rows}
    return areas


@pytest.mark.parametrize("secret", ["k", "é" * 32, "long" * 17])
def test_pseudonym_matches_hmac_sha256(spark, secret):
    texts = [None, "", " A ", "é😀", "x" * 500]
    df = make_df(spark, "id string", [(text,) for text in texts])
    actual = df.select("id", pseudonyms.pseudonymise_column(F.col("id"), secret))
    assert dict(actual.collect()) == {text: keyed_hash(text, secret) for text in texts}


@pytest.mark.parametrize(
    ("tables", "min_buyers"), [("awkward_tables", 3), ("small_tables", 5)]
)
def test_export_pseudonymises_every_row(spark, request, tmp_path, tables, min_buyers):
    snapshot = ParquetSource(spark, request.getfixturevalue(tables)).snapshot()
    path = pseudonyms.export_pseudonymised(snapshot, str(tmp_path), SECRET, min_buyers)
    areas = areas_by_prefix(snapshot[CUSTOMERS].collect(), min_buyers)

    def build_expected_row(name, row):
        values = {
            k: v
            for k, v in row.asDict().items()
            if k not in (*COMMENT_COLUMNS, *ADDRESS_COLUMNS)
        }
        pseudonymised = [
            keyed_hash(v) if k in pseudonyms.ID_COLUMNS else v
            for k, v in values.items()
        ]
        return (
            [*pseudonymised, areas.get(row.customer_zip_code_prefix)]
            if name == CUSTOMERS
            else pseudonymised
        )

    exported = {
        name: spark.read.parquet(f"{path}/{name}.parquet") for name in LAKE_TABLES
    }
    for name, df in snapshot.items():
        assert to_multiset(exported[name]) == to_multiset(
            build_expected_row(name, row) for row in df.collect()
        ), name
    sales = pseudonyms.read_exported_sales(spark, path)
    order_items = exported[ITEMS].join(exported[ORDERS], "order_id", "left")
    assert to_multiset(sales) == to_multiset(
        order_items.join(exported[CUSTOMERS], "customer_id", "left"), *sales.columns
    )


def test_export_is_not_published_if_an_area_has_too_few_buyers(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        pseudonyms, "with_area", lambda df, _: df.withColumn("area", df[0])
    )
    tables = ParquetSource(spark, awkward_tables).snapshot()
    with pytest.raises(RuntimeError, match="fewer than 5 buyers"):
        pseudonyms.export_pseudonymised(tables, str(tmp_path), SECRET)
    assert VersionedFolder(spark, str(tmp_path)).current() is None


def test_order_round_trips_as_single_json_line(spark, tmp_path):
    # This timestamp does not exist in the session time zone.
    timestamp = "2024-03-10T00:30:00.000001"
    message = 'a\r\n"b" é\\'
    rows = {
        ORDERS: [("o", "unknown", None, timestamp), (None, "c")],
        REVIEWS: [("r", "o", 5, "", message)] * 2 + [("stray", "x"), ("unnamed", None)],
    }
    documents = build_order_documents(
        {n: make_df(spark, n, rows.get(n, [])) for n in LAKE_TABLES}
    )
    write_documents(documents.union(documents), str(tmp_path))
    path = write_documents(documents, str(tmp_path))

    lines = [
        line
        for file in Path(path).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    (document,) = map(json.loads, lines)
    assert document["order_purchase_timestamp"] == timestamp
    assert (document["customer"], document["items"], document["payments"]) == (
        None,
        [],
        [],
    )
    assert [[r[name] for name in COMMENT_COLUMNS] for r in document["reviews"]] == [
        ["", message]
    ] * 2
    assert read_documents(spark, str(tmp_path)).collect() == documents.collect()
