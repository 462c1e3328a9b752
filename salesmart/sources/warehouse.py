"""Warehouse storage: Parquet tables registered in the session catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from salesmart.files import (
    get_append_options,
    get_compressed_writer,
    create_folder,
    qualify_path,
)
from salesmart.functions.dates import from_utc_instant, to_utc_instant
from salesmart.operators.joins import anti_join_batch
from salesmart.operators.sieve import bloom_prefilter
from salesmart.period import Period
from salesmart.schemas import MONTH
from salesmart.sources.months import NULL_PARTITION_VALUE, Months, partition_by_month
from salesmart.workspace import materialize, new_folder_path, tidy

FACT_SALES = "fact_sales"

# Maps each table partitioned by purchase month to the column that the month is derived from.
_PARTITION_DATE_COLUMNS = {FACT_SALES: "date_id"}


@dataclass(frozen=True)
class Warehouse:
    """The tables of one catalog database, with their data files under ``root``.

    Tables are external. An overwrite writes the new files before pointing the catalog at them, so
    a failed job leaves the previous version readable, and no file is ever deleted. Tables created
    by other jobs are read and appended to in their existing layout, partitioned or not.

    The catalog cannot atomically swap a partitioned table or one whose column types change. The
    fully written replacement is registered as ``NAME_pending`` while the old table is dropped or
    renamed. If the job is interrupted at that point, ``read`` falls back to the pending table, and
    the next write completes the swap.

    Spark registers tables with ``timestamp_ntz`` columns in a format that only Spark can read.
    With ``hive_compatible``, timestamps are stored as UTC instants instead. ``read`` always returns
    them as ``timestamp_ntz``.
    """

    spark: SparkSession
    root: str
    database: str = "default"
    hive_compatible: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder, with its own database."""
        return cls(
            spark, new_folder_path(spark, "warehouse"), f"salesmart_{uuid.uuid4().hex}"
        )

    def table_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def has(self, name: str) -> bool:
        """Return whether a table or its pending replacement exists in the catalog."""
        return self._exists(name) or self._exists(_pending(name))

    def settle(self, name: str) -> bool:
        """Like ``has``, but first complete any interrupted swap. For use by the table's writer."""
        if self._exists(name):
            return True
        if is_pending := self._exists(_pending(name)):
            self._rename(_pending(name), name)
        return is_pending

    def read(self, name: str, months: Months | None = None) -> DataFrame:
        """Read a table with the columns it was written with.

        If ``months`` is given, prune a partitioned table to those months and the null partition.
        """
        df = _convert_columns_of_type(self._stored(name), "timestamp", from_utc_instant)
        if months is not None and MONTH in df.columns:
            df = df.filter(F.col(MONTH).isin(*months - {None}) | F.isnull(MONTH))
        return df.drop(MONTH) if name in _PARTITION_DATE_COLUMNS else df

    def read_period(self, name: str, period: Period) -> DataFrame:
        """Read a period's rows from a month-partitioned table, using partition pruning."""
        return self.read(name, period.months).filter(
            period.contains(_PARTITION_DATE_COLUMNS[name])
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a table. ``df`` may be derived from the table being overwritten."""
        table = self.table_name(name)
        location = self._new_location(name)
        df = _partition_for_write(name, df)
        if self.hive_compatible:
            df = _convert_columns_of_type(df, "timestamp_ntz", to_utc_instant)
        if not self.settle(name):
            self._rename(self._stage(name, df, location), name)
        elif self._can_switch_in_place(name, df):
            self._writer(df).parquet(location)
            if new_fields := df.drop(*self._stored(name).columns).schema:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
                )
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {{path}}", path=location)
        else:
            staging_name = self._stage(name, df, location)
            if self._exists(_pending(name)):
                self._retire(_pending(name))
            self._rename(staging_name, _pending(name))
            self._retire(name)
            self._rename(_pending(name), name)
        self.spark.catalog.refreshTable(table)

    def replace_month(self, name: str, month: str, df: DataFrame) -> None:
        """Overwrite one ``yyyy-MM`` partition, leaving the others unchanged."""
        self.replace_months(name, frozenset({month}), df)

    def replace_months(self, name: str, months: Months, df: DataFrame) -> None:
        """Overwrite the given month partitions. They are swapped one at a time, not atomically."""
        self.settle(name)
        if MONTH not in self._stored(name).columns:
            raise ValueError(f"{name} is not partitioned by month; rebuild it first")
        table = self.table_name(name)
        location = self._new_location(name)
        self._writer(self._fitted(name, df)).parquet(location, partitionBy=MONTH)
        partition_spec = f"PARTITION ({MONTH} = {{month}})"
        for month in sorted(month or NULL_PARTITION_VALUE for month in months):
            path = f"{location}/{MONTH}={month}"
            create_folder(self.spark, path)
            for clause in (
                f"ADD IF NOT EXISTS {partition_spec}",
                f"{partition_spec} SET",
            ):
                statement = f"ALTER TABLE {table} {clause} LOCATION {{path}}"
                self.spark.sql(statement, month=month, path=path)
        self.spark.catalog.refreshTable(table)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. Missing columns are filled with null."""
        if not self.settle(name):
            self.replace(name, df)
            return
        # insertInto takes its options from the table, not from the writer.
        table = self.table_name(name)
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in get_append_options().items()
        )
        self.spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ({options})")
        self.spark.catalog.refreshTable(table)
        self._fitted(name, df).write.insertInto(table)

    def insert_new(
        self, name: str, df: DataFrame, key: str, *, match_nulls: bool = False
    ) -> None:
        """Insert the rows whose key is not already in the table. Existing rows are never updated.

        Different rows that share a new key are all inserted. A null key is always treated as new
        unless ``match_nulls`` is set.
        """
        if not self.settle(name):
            self.append(name, df)
            return
        with tidy(self.spark):
            existing_df = bloom_prefilter(self.read(name), df, key)
            df = materialize(
                anti_join_batch(df, existing_df, key, match_nulls=match_nulls)
            )
            if not df.isEmpty():
                self.append(name, df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer, avoiding Zstandard if ``hive_compatible``: older Hive cannot read it."""
        return df.write if self.hive_compatible else get_compressed_writer(df)

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(name))

    def _is_external(self, name: str) -> bool:
        return (
            self.spark.catalog.getTable(self.table_name(name)).tableType == "EXTERNAL"
        )

    def _stored(self, name: str) -> DataFrame:
        is_pending = not self._exists(name) and self._exists(_pending(name))
        return self.spark.table(self.table_name(_pending(name) if is_pending else name))

    def _can_switch_in_place(self, name: str, df: DataFrame) -> bool:
        if name in _PARTITION_DATE_COLUMNS:
            return False
        old_types = self._stored(name).dtypes
        new_types = df.dtypes
        return old_types == new_types or (
            old_types == new_types[: len(old_types)] and self._is_external(name)
        )

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.table_name(old)} RENAME TO {self.table_name(new)}"
        )

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        """Align ``df`` with the schema of the target table."""
        target_df = self._stored(name)
        df = _partition_for_write(name, df)
        if "timestamp" in dict(target_df.dtypes).values():
            df = _convert_columns_of_type(df, "timestamp_ntz", to_utc_instant)
        return df.to(target_df.schema)

    def _stage(self, name: str, df: DataFrame, location: str) -> str:
        """Write ``df`` to a uniquely named staging table and return its name."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {{path}}",
            path=qualify_path(self.spark, self.root),
        )
        staging_name = f"{name}_staged_{uuid.uuid4().hex}"
        table = self.table_name(staging_name)
        partition_col = MONTH if name in _PARTITION_DATE_COLUMNS else None
        self._writer(df).saveAsTable(
            table, "parquet", partitionBy=partition_col, path=location
        )
        return staging_name

    def _retire(self, name: str) -> None:
        """Drop an external table. Rename a managed one, as dropping it would delete its files."""
        if self._is_external(name):
            self.spark.sql(f"DROP TABLE {self.table_name(name)}")
        else:
            self._rename(name, f"{name}_retired_{uuid.uuid4().hex}")

    def _new_location(self, name: str) -> str:
        return qualify_path(self.spark, f"{self.root}/{name}-{uuid.uuid4().hex}")


def _pending(name: str) -> str:
    return f"{name}_pending"


def _partition_for_write(name: str, df: DataFrame) -> DataFrame:
    return (
        partition_by_month(df, _PARTITION_DATE_COLUMNS[name])
        if name in _PARTITION_DATE_COLUMNS
        else df
    )


def _convert_columns_of_type(
    df: DataFrame, source_type: str, convert: Callable[[str], Column]
) -> DataFrame:
    return df.withColumns(
        {name: convert(name) for name, dtype in df.dtypes if dtype == source_type}
    )


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return f"`{name}`"
