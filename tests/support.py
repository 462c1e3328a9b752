"""Helpers that build small tables and compare results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from salesmart.schemas import (
    ITEMS,
    LAKE_KEYS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    SCHEMAS,
    SELLERS,
)

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

at = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build a table from tuples or mappings. Omitted values are null; timestamps may be ISO strings."""
    timestamp_columns = {
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    }
    records = []
    for row in rows:
        values = (
            row
            if isinstance(row, Mapping)
            else dict(zip(schema.names, row, strict=False))
        )
        records.append(
            {
                k: at(v) if k in timestamp_columns and isinstance(v, str) else v
                for k, v in values.items()
            }
        )
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping] = ()
) -> DataFrame:
    """Build a small DataFrame. ``schema`` is a source table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def write_tables(folder: Path, rows_by_table: Mapping[str, Iterable[tuple]]) -> str:
    """Write all source tables as Parquet. Tables not in ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks raise an error."""
    return df.where(F.raise_error(F.lit("made to fail")).isNull())


def get_input_files(df: DataFrame) -> list[Path]:
    """Return the local paths of a DataFrame's input files."""
    return [Path(urlparse(file).path) for file in df.inputFiles()]


@contextmanager
def unreadable_month(month: str, *roots: str | Path) -> Iterator[list[Path]]:
    """Temporarily corrupt the files in a month's partitions so that reading them fails."""
    files = [
        file for root in roots for file in Path(root).rglob(f"*={month}/*.parquet")
    ]
    contents = [file.read_bytes() for file in files]
    for file, content in zip(files, contents, strict=True):
        file.write_bytes(bytes(len(content)))
    yield files
    for file, content in zip(files, contents, strict=True):
        file.write_bytes(content)


def expected_slice_rows(
    tables: Mapping[str, list[Row]], start_date: date, end_date: date
) -> dict[str, list[Row]]:
    """Select the orders in an inclusive date range and their related rows by brute force."""
    dated_orders = [order for order in tables[ORDERS] if order[PURCHASED_AT]]
    selected = {
        ORDERS: [
            order
            for order in dated_orders
            if start_date <= order[PURCHASED_AT].date() <= end_date
        ]
    }
    for name, key in list(LAKE_KEYS.items())[1:]:
        referenced_keys = {
            row[key]
            for row in selected[ITEMS if name in (SELLERS, PRODUCTS) else ORDERS]
        }
        selected[name] = [
            row for row in tables[name] if row[key] in referenced_keys - {None}
        ]
    return selected


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset, optionally selecting ``columns`` from a DataFrame first."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(row) for row in rows)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match DuckDB's result, within float tolerance."""
    expected = connect_duckdb(folder).sql(sql)
    types = [_DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections of rows match in any order, within float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {tuple(actual_row)}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_values(df: DataFrame) -> Counter:
    """Run a query and return the number of shuffled values per column name."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    counts = Counter()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            counts.update(dict.fromkeys(node.schema().fieldNames(), records_written))
    return counts


@contextmanager
def shuffles_of_writes() -> Iterator[Counter]:
    """Sum ``count_shuffled_values`` over every DataFrame written as Parquet within the block."""
    counts = Counter()
    counts_per_write = []
    original_write = DataFrameWriter.parquet

    def count_and_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        counts_per_write.append(count_shuffled_values(writer._df))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        yield counts
    counts.update(sum(counts_per_write, Counter()))


def get_parquet_codecs(folder: str | Path) -> set[str]:
    """Return the compression codecs used by the Parquet files under a folder."""
    footers = [pq.read_metadata(file) for file in Path(folder).rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    return exact, [value for value in row if isinstance(value, float)]


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
