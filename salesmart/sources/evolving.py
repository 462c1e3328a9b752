"""A lake table with schema evolution: batches may add, omit, reorder or widen columns."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StructField,
    StructType,
)

from salesmart.files import VersionedFolder, read_lines, write_lines

BATCH_NUMBER = "batch_number"

# Lossless numeric type widenings that Spark's Parquet reader supports.
_TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}
# Minimum precision that Spark requires to read each stored integer type as a decimal.
_INTEGER_PRECISION = {"tinyint": 10, "smallint": 10, "int": 10, "bigint": 20}
_SCHEMA = "_SCHEMA"
_BATCHES = "_BATCHES"
_REASON = "_REASON"


class IncompatibleSchema(ValueError):
    """Raised when a batch's schema cannot be merged with the table's schema."""


@dataclass(frozen=True)
class EvolvingTable:
    """Parquet batches under ``root`` that are read as one table using the latest schema.

    Each batch keeps its original schema, so schema changes never rewrite files. The updated table
    schema and batch manifest are stored alongside the batch's data, and all three are committed
    atomically. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def offer(self, batch_number: int, batch: DataFrame) -> bool:
        """Append a batch, or quarantine the whole batch if ``merge_schemas`` rejects it.

        Return whether the batch is stored. Resubmitting a committed batch number is a no-op, and a
        rejected batch number may be retried.
        """
        batches = self._batches()
        if batch_number in batches:
            return True
        try:
            schema = merge_schemas(self.schema(), batch.schema)
        except IncompatibleSchema as error:
            with self._quarantine(batch_number).new_version() as path:
                batch.write.parquet(path)
                write_lines(self.spark, f"{path}/{_REASON}", [str(error)])
            return False
        with self._rows.new_version() as path:
            batch.withColumn(
                BATCH_NUMBER, F.lit(batch_number).cast("int")
            ).write.parquet(path)
            batches[batch_number] = path.rpartition("/")[2]
            write_lines(self.spark, f"{path}/{_SCHEMA}", [schema.json()])
            write_lines(
                self.spark, f"{path}/{_BATCHES}", map(json.dumps, batches.items())
            )
        return True

    def read(self) -> DataFrame:
        """Read all rows, with ``batch_number`` first. Columns missing from a batch are null."""
        schema = StructType([StructField(BATCH_NUMBER, IntegerType()), *self.schema()])
        return self.spark.read.schema(schema).parquet(*self._paths())

    def schema(self) -> StructType:
        """Return the merged schema of all stored batches, or an empty schema for a new table."""
        current = self._rows.current()
        return self._schema_at(current) if current else StructType()

    def schema_versions(self) -> list[StructType]:
        """Return the table's schema history, oldest first."""
        return [schema for schema, _ in groupby(map(self._schema_at, self._paths()))]

    def refused(self, batch_number: int) -> tuple[DataFrame, str]:
        """Return the latest quarantined rows for a batch number, and the rejection reason."""
        path = self._quarantine(batch_number).require_current()
        return self.spark.read.parquet(path), " ".join(
            read_lines(self.spark, f"{path}/{_REASON}")
        )

    @property
    def _rows(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/rows")

    def _quarantine(self, batch_number: int) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.root}/quarantine/batch-{batch_number}"
        )

    def _batches(self) -> dict[int, str]:
        current = self._rows.current()
        lines = read_lines(self.spark, f"{current}/{_BATCHES}") if current else []
        return dict(map(json.loads, lines))

    def _paths(self) -> list[str]:
        return [f"{self._rows.path}/{name}" for name in self._batches().values()]

    def _schema_at(self, path: str) -> StructType:
        (line,) = read_lines(self.spark, f"{path}/{_SCHEMA}")
        return StructType.fromJson(json.loads(line))


def merge_schemas(table_schema: StructType, batch_schema: StructType) -> StructType:
    """Merge a batch schema into the table schema, adding new columns and widening numeric types.

    Columns match by name, ignoring order and case. Any other type change is incompatible.
    """
    fields = {field.name.lower(): field for field in table_schema}
    errors = []
    for field in batch_schema.toNullable():
        existing_field = fields.get(field.name.lower(), field)
        if field.name.lower() == BATCH_NUMBER:
            errors.append(f"{field.name} is the table's own column")
        elif not _is_same_or_wider(field.dataType, existing_field.dataType):
            old_type = existing_field.dataType.simpleString()
            new_type = field.dataType.simpleString()
            errors.append(
                f"{existing_field.name} changes from {old_type} to {new_type}"
            )
        fields[field.name.lower()] = StructField(existing_field.name, field.dataType)
    if errors:
        raise IncompatibleSchema("; ".join(errors))
    return StructType(list(fields.values()))


def _is_same_or_wider(new: DataType, old: DataType) -> bool:
    if isinstance(new, DecimalType) and old.simpleString() in _INTEGER_PRECISION:
        old = DecimalType(_INTEGER_PRECISION[old.simpleString()])
    if isinstance(new, DecimalType) and isinstance(old, DecimalType):
        return 0 <= new.scale - old.scale <= new.precision - old.precision
    return new == old or new.simpleString() in _TYPE_WIDENINGS.get(
        old.simpleString(), ()
    )
