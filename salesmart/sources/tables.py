"""The interface for reading the seven source tables, with Parquet and DataFrame implementations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.files import get_append_options, get_compressed_writer
from salesmart.operators.slicing import Tables, slice_orders
from salesmart.period import Period
from salesmart.schemas import LAKE_TABLES, ORDERS, PURCHASED_AT, SCHEMAS
from salesmart.sources.months import Months


class Source(ABC):
    """Base class for data sources that provide the marketplace tables by name."""

    # The purchase months that ``around`` pruned this source to, or None if it was not pruned.
    months: Months | None = None

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a full table with its declared schema."""

    def snapshot(self) -> Tables:
        """Read all seven tables without a date filter."""
        return {name: self.read(name) for name in LAKE_TABLES}

    def around(self, df: DataFrame) -> Source:
        """Return a source with all rows for each ``order_id`` in ``df``. Others may be pruned."""
        return self

    def orders_of_period(self, period: Period) -> DataFrame:
        """Return the orders purchased in a period."""
        return self.narrowed(period)[ORDERS].filter(period.contains(PURCHASED_AT))

    def slice(self, period: Period, *, stored: bool = False) -> Tables:
        """Return the orders purchased in a period, along with their related rows of any date.

        A period with no orders yields seven empty tables with their schemas preserved.
        """
        return slice_orders(
            self.narrowed(period), period.contains(PURCHASED_AT), stored=stored
        )

    def narrowed(self, period: Period) -> Tables:
        """Return the seven tables, pruning rows outside the slice where the source supports it."""
        return self.snapshot()


@dataclass(frozen=True)
class ParquetSource(Source):
    """A source backed by a folder with one ``NAME.parquet`` file or directory per table."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        get_compressed_writer(df).options(**get_append_options()).parquet(
            self._path(name), "append"
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


@dataclass(frozen=True)
class FrameSource(Source):
    """A source backed by caller-provided DataFrames."""

    tables: Tables

    def read(self, name: str) -> DataFrame:
        return self.tables[name]


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a Parquet folder, in the order given."""
    source = ParquetSource(spark, folder)
    return [source.read(name) for name in names]
