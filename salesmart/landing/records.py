"""Schema validation and type parsing for CSV records.

The rules are stricter than Spark's casts, which accept ``1e3``, ``NaN``, padded numbers and dates
without a time. They are more lenient in one case: an integer may be written as ``40.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import SOURCE_SCHEMAS

# Null markers used by database exports.
NULL_MARKERS = ("", "\\N")
# Missing-value markers used by spreadsheets and DataFrame libraries.
MISSING_VALUE_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

WRONG_FIELD_COUNT = "wrong_field_count"
BAD_VALUE = "bad_value"
UNKNOWN_TABLE = "unknown_table"

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++(?:\.0*+)?",
    "double": DECIMAL_PATTERN,
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_value(text: Column, dtype: str) -> Column:
    """Parse a string as ``dtype``, returning null if it is invalid."""
    if dtype == "string":
        return text
    value = _try_cast_value(text, dtype)
    if dtype == "double":
        value = F.when(F.abs(value) < float("inf"), value)
    return F.when(is_full_match(text, _TYPE_PATTERNS[dtype]), value)


def validate_records(records: DataFrame) -> DataFrame:
    """Add each record's rejection ``reason`` and first ``bad_column``, both null if it is valid.

    Records of all tables are validated in one pass, each against the schema of its ``table_name``.
    """
    schema_entries = []
    for table, schema in SOURCE_SCHEMAS.items():
        columns = ", ".join(
            f"struct('{column.name}' AS name, '{column.dataType.simpleString()}' AS kind)"
            for column in schema
        )
        schema_entries += [F.lit(table), F.expr(f"array({columns})")]
    expected_schema = F.try_element_at(F.create_map(*schema_entries), "table_name")

    def get_name_if_invalid(text: Column, column: Column) -> Column:
        type_errors = [
            F.when(column["kind"] == dtype, parse_value(text, dtype).isNull())
            for dtype in _TYPE_PATTERNS
        ]
        return F.when(
            ~text.isin(*NULL_MARKERS) & F.coalesce(*type_errors), column["name"]
        )

    field_count_matches = F.array_size("fields").eqNullSafe(
        F.array_size(expected_schema)
    )
    bad_columns = F.array_compact(
        F.zip_with("fields", expected_schema, get_name_if_invalid)
    )
    reason = (
        F.when(expected_schema.isNull(), UNKNOWN_TABLE)
        .when(~field_count_matches, WRONG_FIELD_COUNT)
        .when(F.col("bad_column").isNotNull(), BAD_VALUE)
    )
    validated = records.withColumn(
        "bad_column", F.when(field_count_matches, F.get(bad_columns, 0))
    )
    return validated.withColumn("reason", reason)


def get_accepted_rows(validated: DataFrame, table: str) -> DataFrame:
    """Return the accepted records for ``table``, cast to its declared schema."""
    values = []
    for position, column in enumerate(SOURCE_SCHEMAS[table]):
        text = F.get("fields", position)
        value = F.when(
            ~text.isin(*NULL_MARKERS),
            _try_cast_value(text, column.dataType.simpleString()),
        )
        values.append(value.alias(column.name))
    return validated.filter(
        (F.col("table_name") == table) & F.col("reason").isNull()
    ).select(values)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected records with their source file and error details."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select("file_name", "table_name", "record", "reason", "bad_column")


def _try_cast_value(text: Column, dtype: str) -> Column:
    cast_input = F.substring_index(text, ".", 1) if dtype == "int" else text
    return cast_input.try_cast(dtype)
