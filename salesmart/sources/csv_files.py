"""Read and write CSV with a header, comma delimiter, LF line endings and doubled-quote escaping.

A delivery is read as raw string *records* with ``file_name``, ``table_name``, ``header`` (the
column names), ``record`` (the record text) and ``fields`` (the unquoted values).
``salesmart.landing`` validates and casts them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.files import VersionedFolder
from salesmart.operators.rows import union_all
from salesmart.operators.sizes import ensure_parallelism
from salesmart.schemas import get_column_names

# Spark's defaults would trim strings, rewrite line endings, and treat backslash and NUL as escapes.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_MALFORMED = "_misshapen"
# The parser preallocates maxColumns slots (20,480 by default); a wider record fails the task.
_MAX_FIELDS = 2**22
# Files below this size cannot fill that buffer, and allocating it costs far more than parsing them.
_SMALL_FILE_BYTES = 120_000
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"


def write_csv(df: DataFrame, folder: str) -> str:
    """Export a DataFrame as CSV to a new version of the folder, and return its path.

    All values round-trip through ``read_csv``, except that empty strings become null. The previous
    export stays current until the new one is complete.
    """
    formatted_cols = [
        _format_as_text(name, dtype).alias(name) for name, dtype in df.dtypes
    ]
    with VersionedFolder(df.sparkSession, folder).new_version() as path:
        df.select(formatted_cols).write.options(**DIALECT, quoteAll="true").csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multi_line: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files in FAILFAST mode, so any record that does not match the schema fails the job.

    Without a schema, names come from the header and types are inferred in an extra pass. Inference
    turns a zip prefix into a number, so pass the schema for known tables. Files are splittable only
    when ``multi_line`` is off, so disable it for tables without free text.
    ``options``, such as ``nullValue`` or ``escape``, override the dialect.
    """
    options = {**DIALECT, "mode": "FAILFAST", "multiLine": multi_line, **options}
    return spark.read.options(**options).csv(path, schema, inferSchema=schema is None)


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: str,
    *,
    names: Sequence[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a table's raw CSV records as a batch or stream, without loading whole files into memory.

    Fields map by position to the table's columns, or to ``names`` if given. A record with the wrong
    field count has null ``fields``. With ``multi_line`` off, large files are split across tasks.
    """
    names = list(names or get_column_names(table))
    schema = StructType(
        [StructField(name, StringType()) for name in [*names, _MALFORMED]]
    )
    options = {
        **DIALECT,
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": _MALFORMED,
    }
    fields = F.array(*(F.coalesce(name, F.lit("")) for name in names))
    serialized_record = F.array_join(F.transform(fields, _quote_if_needed), ",")

    def read_matching_files(file_filter: Column, max_columns: int) -> DataFrame:
        df = reader.schema(schema).options(**options, maxColumns=max_columns).csv(path)
        return df.filter(file_filter).select(
            *_lineage_columns(table),
            F.lit(names).alias("header"),
            F.coalesce(_MALFORMED, serialized_record).alias("record"),
            F.when(F.col(_MALFORMED).isNull(), fields).alias("fields"),
        )

    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    is_small = is_uncompressed & (F.col("_metadata.file_size") < _SMALL_FILE_BYTES)
    return read_matching_files(is_small, _SMALL_FILE_BYTES + 1).union(
        read_matching_files(~is_small, _MAX_FIELDS)
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of CSV files that share the same header."""
    return spark.read.options(**DIALECT).csv(path).columns


def read_delivery(
    spark: SparkSession, paths: Mapping[str, str], *, multi_line: bool = True
) -> DataFrame:
    """Read a delivery's raw records from disk, given a file, folder or glob for each table."""
    return union_all(
        read_records(spark.read, path, name, multi_line=multi_line)
        for name, path in paths.items()
    )


def list_delivery(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """List the ``file_name`` and ``table_name`` of each file in a delivery on disk."""
    return union_all(
        spark.read.load(path, "binaryFile").select(_lineage_columns(name))
        for name, path in paths.items()
    )


def split_files(files: DataFrame, *, keep_header: bool = False) -> DataFrame:
    """Parse raw records from a DataFrame that holds one whole CSV file in each row's ``content``.

    Each record includes its ``position`` in the file. The header is at position 0 and is dropped
    unless ``keep_header`` is set. Empty lines are skipped.
    """
    header = _split_fields(F.regexp_extract("content", _RECORD_PATTERN, 0))
    records = F.posexplode_outer(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    )
    records_df = files.withColumn("header", header).select(
        "file_name", "table_name", "header", records.alias("position", "record")
    )
    if not keep_header:
        records_df = records_df.filter(F.col("position") > 0)
    # Wrap the split in a generator so it runs once rather than again in each downstream filter.
    return ensure_parallelism(records_df).withColumn(
        "fields", F.explode(F.array(_split_fields(F.col("record"))))
    )


def _lineage_columns(table: str) -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(table).alias("table_name"),
    ]


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _quote_if_needed(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)


def _format_as_text(name: str, dtype: str) -> Column:
    """Format NTZ timestamps as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if nonzero."""
    return F.col(name).cast("string") if dtype == "timestamp_ntz" else F.col(name)
