"""Tests for the curated layer against a row-by-row reference implementation."""

from collections import Counter, defaultdict

import pytest

from salesmart.plans import curate
from salesmart.plans.curate import CuratedLayer, split_trusted
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from salesmart.sources.tables import ParquetSource
from tests.support import to_multiset

# Each table's primary key and parent tables. Parents must be listed before their children.
VALIDATION_RULES = {
    CUSTOMERS: (["customer_id"], []),
    SELLERS: (["seller_id"], []),
    PRODUCTS: (["product_id"], []),
    ORDERS: (["order_id"], [CUSTOMERS]),
    ITEMS: (["order_id", "order_item_id"], [ORDERS, SELLERS, PRODUCTS]),
    PAYMENTS: (["order_id", "payment_sequential"], [ORDERS]),
    REVIEWS: (["order_id", "review_id"], [ORDERS]),
}


def expected_row_outcomes(source):
    """Yield ``(table, row, outcome)`` for every source row, computed by brute force."""
    valid_ids = defaultdict(set)
    for name, (key_columns, parents) in VALIDATION_RULES.items():
        groups = defaultdict(list)
        for row in source.read(name).collect():
            groups[tuple(row[column] for column in key_columns)].append(row)
        for key_values, rows in groups.items():
            if None in key_values:
                yield from ((name, row, "null_key") for row in rows)
                continue
            rows.sort(
                key=lambda row: (-row.count(None), [(v is not None, v) for v in row])
            )
            best = rows.pop()
            yield from (
                (name, row, "copy" if row == best else "conflict") for row in rows
            )
            has_valid_parents = all(
                best[VALIDATION_RULES[parent][0][0]] in valid_ids[parent]
                for parent in parents
            )
            if has_valid_parents:
                valid_ids[name].add(key_values[0])
            yield name, best, "kept" if has_valid_parents else "orphan"


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
def test_every_row_is_kept_or_quarantined_unmodified(spark, request, tmp_path, tables):
    raw = ParquetSource(spark, request.getfixturevalue(tables))
    layer = CuratedLayer(spark, str(tmp_path))
    layer.build(raw)

    expected = list(expected_row_outcomes(raw))
    actual = Counter()
    for name in VALIDATION_RULES:
        actual.update(
            (name, *row, "kept") for row in layer.tables().read(name).collect()
        )
        actual.update((name, *row) for row in layer.quarantine(name).collect())
    assert actual == Counter((name, *row, outcome) for name, row, outcome in expected)

    groups = defaultdict(list)
    for name, row, outcome in expected:
        groups[name, row[VALIDATION_RULES[name][0][0]], outcome].append(row.asDict())
    expected_report = []
    for group, rows in groups.items():
        null_count = sum(value is None for row in rows for value in row.values())
        amounts = {row.get("price", row.get("payment_value")) for row in rows} - {None}
        expected_report.append(
            (*group, len(rows), null_count, max(amounts, default=None))
        )
    assert to_multiset(layer.outcomes()) == to_multiset(expected_report)


def test_deduplicates_heavily_skewed_key(spark, nothing_is_small):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "1 AS v"
    )
    valid_df, rejected_df = split_trusted(df, ["k"], {})
    assert valid_df.count() == 60_001
    assert to_multiset(rejected_df.groupBy("k", "outcome").count()) == to_multiset(
        [(0, "copy", 29_999)]
    )


def test_layer_is_not_published_when_rows_are_lost(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        curate, "split_trusted", lambda df, *_: (df.limit(0), df.limit(1))
    )
    layer = CuratedLayer(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="kept or quarantined"):
        layer.build(ParquetSource(spark, awkward_tables))
    with pytest.raises(FileNotFoundError):
        layer.tables()
