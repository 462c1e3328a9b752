"""The data lake: a Parquet copy of the source tables, populated by append-only loads."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from salesmart.files import (
    VersionedFolder,
    get_append_options,
    get_compressed_writer,
    read_lines,
    write_lines,
)
from salesmart.functions.dates import month_key
from salesmart.operators.joins import semi_join_batch, skew_join
from salesmart.operators.rows import union_all
from salesmart.operators.sieve import bloom_semi_join, bloom_anti_join, bloom_prefilter
from salesmart.operators.slicing import Tables
from salesmart.period import Period
from salesmart.schemas import (
    ITEMS,
    LAKE_KEYS,
    LAKE_TABLES,
    MONTH,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    REVIEWS,
    SCHEMAS,
    get_column_names,
)
from salesmart.sources.months import (
    Months,
    rebalance_by_month,
    partition_by_month,
    list_month_partitions,
    parse_partition_month,
    months_in,
    prune_partitions,
)
from salesmart.sources.tables import Source
from salesmart.workspace import materialize, new_folder_path

# Detail tables, partitioned by the earliest purchase month of the parent order.
ORDER_DETAILS = (ITEMS, PAYMENTS, REVIEWS)
# Folder of the index that maps each order id to every purchase month it has ever had in the lake.
ORDER_INDEX = "order_months"
_MONTH_PARTITIONED_TABLES = (ORDERS, *ORDER_DETAILS)
# Manifest file listing the partitions that a version inherits from earlier versions.
_INHERITED = "_INHERITED"


@dataclass(frozen=True)
class Lake(Source):
    """A data lake with one versioned Parquet folder per table under ``root``.

    Loads append to the current version; merges and compaction write a new one. Orders are
    partitioned by purchase month, and their items, payments and reviews are co-partitioned with
    them. Detail rows whose order is missing at load time go to the null partition. An order id may
    recur in any month, so a narrow index maps ids to partitions. The index is written before the
    orders, so it may have extra entries but never misses one. If ``months`` is set, reads of these
    four tables are pruned to those months and the undated rows.
    """

    spark: SparkSession
    root: str
    months: Months | None = None
    homes: DataFrame | None = field(default=None, compare=False, repr=False)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared folder."""
        return cls(spark, new_folder_path(spark, "lake"))

    def folder(self, name: str) -> VersionedFolder:
        """Return a table's versioned folder."""
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a table has a committed version."""
        return self.folder(name).current() is not None

    def is_complete(self) -> bool:
        """Return whether all seven tables exist."""
        return all(self.has(name) for name in LAKE_TABLES)

    def read(self, name: str) -> DataFrame:
        return self._scan(name, *prune_partitions(self._parts(name), self.months))

    def in_months(self, months: Months) -> Lake:
        """Return a view of the lake with reads pruned to the given months."""
        return replace(self, months=months)

    def for_filing(self) -> Lake:
        """Return a view with the order-to-partition lookup materialized for reuse across tables."""
        if not self.has(ORDER_INDEX):
            return self
        return replace(
            self, homes=materialize(_get_detail_partitions(self._index()), compact=True)
        )

    def around(self, df: DataFrame) -> Lake:
        """Return a view pruned to the months of the order ids in ``df``, using one index lookup.

        Any purchase months in ``df`` itself are also included.
        """
        if not self.has(ORDER_INDEX):
            return self
        entries = _lookup_index_entries(self._index(), df)
        if PURCHASED_AT in df.columns:
            entries = entries.union(_build_index_entries(df))
        return self.in_months(months_in(entries, MONTH))

    def orders_of_period(self, period: Period) -> DataFrame:
        return (
            self.in_months(period.months)
            .read(ORDERS)
            .filter(period.contains(PURCHASED_AT))
        )

    def narrowed(self, period: Period) -> Tables:
        orders = self.orders_of_period(period)
        pruned_lake = self.around(orders) if self.months is None else self
        return {
            name: orders if name == ORDERS else pruned_lake.read(name)
            for name in LAKE_TABLES
        }

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may be derived from the table's current contents."""
        self._write_version(name, df, inherited=[])

    def replace_months(self, months: Months, orders: DataFrame) -> None:
        """Atomically overwrite the given months of orders, without rewriting other partitions."""
        unaffected_paths = [
            path
            for path in self._parts(ORDERS)
            if parse_partition_month(path) not in months
        ]
        self._write_version(ORDERS, orders, inherited=unaffected_paths)

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Atomically delete all rows matching ``keys`` (null-safe) and insert ``df``.

        Only partitions that contain a matching row are rewritten.
        """
        key = LAKE_KEYS[name]
        partition_paths = self._parts(name)
        folder_suffix = F.regexp_extract(
            "_metadata.file_path", r"(/v\d{8}(/[^/]+)?)/[^/]+$", 1
        )
        key_locations = self._scan(name, *partition_paths).select(
            key, folder_suffix.alias("folder")
        )
        matched_folders = (
            bloom_semi_join(key_locations, keys, key).select("folder").distinct()
        )
        suffixes = tuple(unquote(suffix) for [suffix] in matched_folders.collect())
        affected_paths = [path for path in partition_paths if path.endswith(suffixes)]
        if not affected_paths:
            self.append(name, materialize(df.hint("rebalance"), compact=True))
            return
        retained_df = bloom_anti_join(self._scan(name, *affected_paths), keys, key)
        unaffected_paths = [
            path for path in partition_paths if path not in affected_paths
        ]
        self._write_version(
            name, retained_df.unionByName(df), inherited=unaffected_paths
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist.

        Orders are evaluated twice, so materialize them first if they may change between reads.
        """
        path = self.folder(name).current()
        if path is None:
            self.replace(name, df)
        elif name in _MONTH_PARTITIONED_TABLES and path in self._parts(name):
            # Spark cannot read a folder that mixes month partitions with unpartitioned files.
            self._write_version(name, df, inherited=[path])
        else:
            if name == ORDERS:
                self._extend_index(df)
            self._writer(name, df).options(**get_append_options()).parquet(
                path, "append"
            )

    def compact_index(self) -> None:
        """Deduplicate the index and compact it into fewer files."""
        with self.folder(ORDER_INDEX).new_version() as path:
            get_compressed_writer(self._index().distinct().hint("rebalance")).parquet(
                path
            )

    def superseded(self, name: str) -> list[str]:
        """List the folders that a table no longer references, for a retention policy to delete."""
        obsolete_paths = []
        active_paths = self._parts(name) if self.has(name) else []
        for version in self.folder(name).superseded():
            partition_paths = list_month_partitions(self.spark, version)
            unreferenced_paths = [
                path for path in partition_paths if path not in active_paths
            ]
            obsolete_paths += (
                [version]
                if unreferenced_paths == partition_paths
                else unreferenced_paths
            )
        return obsolete_paths

    def _parts(self, name: str) -> list[str]:
        """List the data folders of a table's current version, including inherited partitions."""
        folder = self.folder(name)
        version = folder.require_current()
        if name not in _MONTH_PARTITIONED_TABLES:
            return [version]
        inherited = read_lines(self.spark, f"{version}/{_INHERITED}")
        return [f"{folder.path}/{path}" for path in inherited] + list_month_partitions(
            self.spark, version
        )

    def _scan(self, name: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def _write_version(self, name: str, df: DataFrame, inherited: list[str]) -> None:
        folder = self.folder(name)
        with folder.new_version() as path:
            self._writer(name, df).parquet(path)
            if name == ORDERS:
                self._extend_index(
                    self._scan(ORDERS, *list_month_partitions(self.spark, path))
                )
            if inherited:
                relative_paths = [
                    partition.removeprefix(f"{folder.path}/") for partition in inherited
                ]
                write_lines(self.spark, f"{path}/{_INHERITED}", relative_paths)

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        df = df.select(get_column_names(name))
        if name not in _MONTH_PARTITIONED_TABLES:
            return get_compressed_writer(df)
        partitioned_df = (
            partition_by_month(df, PURCHASED_AT)
            if name == ORDERS
            else self._beside_their_orders(df)
        )
        return get_compressed_writer(partitioned_df).partitionBy(MONTH)

    def _beside_their_orders(self, df: DataFrame) -> DataFrame:
        if not self.has(ORDER_INDEX):
            return df.withColumn(MONTH, F.lit(None).cast("string"))
        if self.homes is not None:
            partition_lookup = self.homes
        elif self.months is None:
            partition_lookup = _get_detail_partitions(self._index())
        else:
            partition_lookup = _get_detail_partitions(
                _lookup_index_entries(_build_index_entries(self.read(ORDERS)), df)
            )
        return rebalance_by_month(
            skew_join(df, partition_lookup, "order_id", "left"), "order_id"
        )

    def _index(self) -> DataFrame:
        path = self.folder(ORDER_INDEX).require_current()
        return self.spark.read.schema(f"order_id string, {MONTH} string").parquet(path)

    def _extend_index(self, orders: DataFrame) -> None:
        """Add orders to the index, rebuilding it from the existing partitions if it is missing."""
        if path := self.folder(ORDER_INDEX).current():
            get_compressed_writer(_build_index_entries(orders)).options(
                **get_append_options()
            ).parquet(path, "append")
            return
        existing_entries = (
            self._scan(name, partition)
            .select("order_id", F.lit(parse_partition_month(partition)).alias(MONTH))
            .distinct()
            for name in filter(self.has, _MONTH_PARTITIONED_TABLES)
            for partition in self._parts(name)
        )
        with self.folder(ORDER_INDEX).new_version() as path:
            get_compressed_writer(
                union_all([_build_index_entries(orders), *existing_entries])
            ).parquet(path)


def _get_detail_partitions(entries: DataFrame) -> DataFrame:
    """Return each order's earliest month, which is the partition for its detail rows."""
    return entries.groupBy("order_id").agg(F.min(MONTH).alias(MONTH))


def _build_index_entries(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", month_key(PURCHASED_AT).alias(MONTH))


def _lookup_index_entries(entries: DataFrame, df: DataFrame) -> DataFrame:
    return semi_join_batch(bloom_prefilter(entries, df, "order_id"), df, "order_id")
