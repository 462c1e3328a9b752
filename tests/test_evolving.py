"""Tests for schema evolution across batches."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from salesmart.sources.evolving import EvolvingTable, IncompatibleSchema, merge_schemas
from tests.support import to_multiset, make_failing_df, make_df, get_input_files


def test_reads_old_batches_with_latest_schema_without_rewriting(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path))
    assert table.read().collect() == []
    assert table.offer(1, make_df(spark, "n int, x float, d int", [(1, 0.1, 7)]))
    initial_files = set(get_input_files(table.read()))
    assert table.offer(
        2, make_df(spark, "note string, X double, n bigint", [("new", 0.1, 2**40)])
    )
    assert table.offer(3, make_df(spark, "note string", [("alone",)]))
    assert table.offer(4, make_df(spark, "d decimal(12,2)", []))

    assert to_multiset(table.read()) == to_multiset(
        [
            (1, 1, 0.10000000149011612, Decimal(7), None),
            (2, 2**40, 0.1, None, "new"),
            (3, None, None, None, "alone"),
        ]
    )
    assert initial_files < set(get_input_files(table.read()))
    assert [schema.simpleString() for schema in table.schema_versions()] == [
        "struct<n:int,x:float,d:int>",
        "struct<n:bigint,x:double,d:int,note:string>",
        "struct<n:bigint,x:double,d:decimal(12,2),note:string>",
    ]


def test_rejected_failed_and_replayed_batches_leave_table_unchanged(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path))
    first_batch = make_df(spark, "n int", [(1,)])
    assert table.offer(1, first_batch) and table.offer(1, first_batch)
    assert not table.offer(2, make_df(spark, "n string, more int", [("two", 2)]))
    with pytest.raises(Exception, match="made to fail"):
        table.offer(3, make_failing_df(spark.range(5).toDF("n")))
    assert (
        to_multiset(table.read()) == to_multiset([(1, 1)])
        and table.schema() == first_batch.schema
    )

    rejected_df, reason = table.refused(2)
    assert (
        to_multiset(rejected_df) == to_multiset([("two", 2)])
        and reason == "n changes from int to string"
    )
    assert table.offer(2, make_df(spark, "n int", [(2,)]))
    assert to_multiset(table.read()) == to_multiset([(1, 1), (2, 2)])


@pytest.mark.parametrize(
    ("stored", "offered"),
    [
        ("n bigint", "n int"),
        ("n bigint", "n double"),
        ("n int", "n float"),
        ("n decimal(6,2)", "n decimal(7,4)"),
        ("n int", "batch_number int"),
    ],
)
def test_lossy_schema_change_is_incompatible(spark, stored, offered):
    with pytest.raises(IncompatibleSchema):
        merge_schemas(StructType.fromDDL(stored), StructType.fromDDL(offered))
