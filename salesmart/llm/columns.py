"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies and sorts documents, even with duplicate or null ids.

    Keys sort by id ascending with nulls last, using a text hash as the tiebreaker. Rows with the
    same id and text are one document. The key is deterministic across partitions and runs.
    """
    doc_id = F.col(id_col)
    digest = F.xxhash64(sanitize_text(text_col))
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), digest.alias("digest")
    )


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
