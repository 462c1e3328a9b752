"""Curated layer over the raw lake, with unique keys, referential integrity and a quarantine."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.files import VersionedFolder, get_compressed_writer
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import distinct_except, union_all
from salesmart.operators.sieve import BloomFilter
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    LAKE_KEYS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    get_column_names,
)
from salesmart.sources.tables import ParquetSource, Source
from salesmart.workspace import run_concurrently, materialize, tidy

OUTCOME = "outcome"
KEPT = "kept"

# Key columns that identify a detail row within its order.
_DETAIL_KEY_COLUMNS = {
    ITEMS: ["order_item_id"],
    PAYMENTS: ["payment_sequential"],
    REVIEWS: ["review_id"],
}
_PARENTS = {
    ORDERS: [CUSTOMERS],
    ITEMS: [ORDERS, SELLERS, PRODUCTS],
    PAYMENTS: [ORDERS],
    REVIEWS: [ORDERS],
}
# Tables in each level reference only tables in earlier levels.
_DEPENDENCY_LEVELS = (
    [CUSTOMERS, SELLERS, PRODUCTS],
    [ORDERS],
    [ITEMS, PAYMENTS, REVIEWS],
)
_AMOUNT_COLUMNS = {ITEMS: "price", PAYMENTS: "payment_value"}


@dataclass(frozen=True)
class CuratedLayer:
    """The seven curated tables and their quarantine tables under ``root``, replaced atomically."""

    spark: SparkSession
    root: str

    def build(self, raw: Source) -> None:
        """Validate all raw rows, parent tables first, so that rejections cascade to child rows.

        The new version is published only if kept and quarantined row counts sum to each raw count.
        """
        with tidy(self.spark), self._folder.new_version() as version:
            for names in _DEPENDENCY_LEVELS:
                run_concurrently(self.spark, partial(self._curate, raw, version), names)

    def tables(self) -> ParquetSource:
        """Return the curated tables as a source for downstream jobs."""
        return self._tables(self._folder.require_current())

    def quarantine(self, name: str) -> DataFrame:
        """Read a table's rejected rows, with all original columns and their ``outcome``."""
        return self.spark.read.parquet(
            _quarantine(self._folder.require_current(), name)
        )

    def outcomes(self) -> DataFrame:
        """Summarize row count, null count and maximum amount by table, key and outcome."""
        curated = self.tables()

        def get_row_metrics(name: str) -> DataFrame:
            df = (
                curated.read(name)
                .withColumn(OUTCOME, F.lit(KEPT))
                .union(self.quarantine(name))
            )
            amount = (
                [F.col(_AMOUNT_COLUMNS[name]).alias("amount")]
                if name in _AMOUNT_COLUMNS
                else []
            )
            labels = F.lit(name).alias("table_name"), F.col(LAKE_KEYS[name]).alias(
                "row_key"
            )
            return df.select(
                *labels,
                OUTCOME,
                _count_nulls(get_column_names(name)).alias("nulls"),
                *amount,
            )

        return (
            union_all(map(get_row_metrics, LAKE_KEYS))
            .groupBy("table_name", "row_key", OUTCOME)
            .agg(
                F.count("*").alias("row_count"),
                F.sum("nulls").alias("null_fields"),
                F.max("amount").alias("max_amount"),
            )
        )

    @property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def _tables(self, version: str) -> ParquetSource:
        return ParquetSource(self.spark, f"{version}/curated")

    def _curate(self, raw: Source, version: str, name: str) -> None:
        df = raw.read(name)
        curated = self._tables(version)
        parents = {
            LAKE_KEYS[parent]: curated.read(parent) for parent in _PARENTS.get(name, [])
        }
        valid, rejected = split_trusted(
            df, [LAKE_KEYS[name], *_DETAIL_KEY_COLUMNS.get(name, [])], parents
        )
        curated.append(name, valid)
        quarantine_path = _quarantine(version, name)
        get_compressed_writer(rejected.hint("rebalance")).parquet(quarantine_path)
        output_count = union_all(
            [curated.read(name), self.spark.read.parquet(quarantine_path)]
        ).count()
        if output_count != (input_count := df.count()):
            raise RuntimeError(
                f"{name} has {input_count} rows, but {output_count} were kept or quarantined"
            )


def split_trusted(
    df: DataFrame, key: list[str], parents: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected, labeling rejects with the first applicable ``outcome``.

    The survivor for each key is the row with the fewest nulls, with ties broken by the greatest
    values in column order. The outcomes are ``null_key``, ``conflict`` (differs from the survivor),
    ``copy`` (exact duplicate of the survivor) and ``orphan`` (a foreign key named in ``parents``
    has no match in that table's unique key).

    Duplicate keys and foreign key violations are detected from the key columns alone. Rows that
    pass both checks are kept without being shuffled.
    """
    filters = [BloomFilter.of_repeats(df, key)]
    for foreign_key, parent in parents.items():
        filters.append(
            BloomFilter.of(distinct_except(df.select(foreign_key), parent), foreign_key)
        )
    materialized = run_concurrently(
        df.sparkSession, lambda n: filters[n].stored(), range(len(filters))
    )
    marked = df
    needs_validation = _count_nulls([*key, *parents]) > 0
    for index, bloom_filter in materialized.items():
        marked = bloom_filter.mark(marked, f"_caught_{index}")
        needs_validation |= F.col(f"_caught_{index}")

    candidates = materialize(
        marked.filter(needs_validation).select(df.columns), compact=True
    )
    pruned_parents = {
        name: BloomFilter.of(candidates, name).caught(parent)
        for name, parent in parents.items()
    }
    valid, rejected = _validate_and_deduplicate(candidates, key, pruned_parents)
    return marked.filter(~needs_validation).select(df.columns).union(valid), rejected


def _validate_and_deduplicate(
    df: DataFrame, key: list[str], parents: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and rejected rows after exact duplicate and foreign key checks.

    Survivors are selected with an aggregate, and only duplicate keys are joined back to them.
    """
    row = F.struct(*df.columns)
    keyed = df.filter(_count_nulls(key) == 0)
    most_complete = F.max(F.struct(-_count_nulls(df.columns), row.alias("row")))["row"]
    survivors = keyed.groupBy(key).agg(
        most_complete.alias("_survivor"), F.count("*").alias("_rows")
    )
    survivors = survivors.select("_survivor.*", "_rows", F.lit(True).alias("_linked"))
    for foreign_key, parent in parents.items():
        parent_keys = parent.select(foreign_key, F.lit(True).alias("_found"))
        has_parents = F.col("_linked") & F.col("_found").isNotNull()
        survivors = skew_join(survivors, parent_keys, foreign_key, "left")
        survivors = survivors.withColumn("_linked", has_parents).drop("_found")
    survivors = materialize(survivors, compact=True)

    duplicate_keys = survivors.filter(F.col("_rows") > 1).select(
        *key, row.alias("_survivor")
    )
    outcome = (
        F.when(row == F.col("_survivor"), "copy").otherwise("conflict").alias(OUTCOME)
    )
    duplicates = skew_join(keyed, duplicate_keys, key).select(*df.columns, outcome)
    rejected = [
        df.filter(_count_nulls(key) > 0).withColumn(OUTCOME, F.lit("null_key")),
        _get_surplus_duplicates(duplicates, key),
        survivors.filter(~F.col("_linked")).select(
            *df.columns, F.lit("orphan").alias(OUTCOME)
        ),
    ]
    return survivors.filter("_linked").select(df.columns), union_all(rejected)


def _get_surplus_duplicates(duplicates: DataFrame, key: list[str]) -> DataFrame:
    """Drop one ``copy`` row per key, using materialized row ids to avoid co-locating duplicates."""
    numbered = materialize(
        duplicates.withColumn("_number", F.monotonically_increasing_id())
    )
    copies = numbered.filter(F.col(OUTCOME) == "copy")
    survivor_ids = copies.groupBy(key).agg(F.min("_number").alias("_number"))
    return numbered.join(survivor_ids, "_number", "left_anti").drop("_number")


def _count_nulls(columns: list[str]) -> Column:
    return sum(F.isnull(name).cast("int") for name in columns)


def _quarantine(version: str, name: str) -> str:
    return f"{version}/quarantine/{name}.parquet"
