"""Helpers and small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.catalog import Query
from salesmart.expected import get_expected_sql
from tests.support import assert_same_rows, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "x",
    "Two WORDS",
    " leading and trailing ",
    "İSTANBUL ẞ ÉCOLE no\xa0break\u2003space\x1cseparator\x85next",
    "emoji 👩‍👩‍👧 and 漢字かな交じり文 and a\x00null",
    "line one\r\nline one\r\nline one\n \n \nline one",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ba be bi da de do ka ki ku la le lo ma mi na ne ra ri sa so ta te tu vé".split()
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each set to its own name, to test column name collisions."""
    return df.withColumns({name: F.lit(name) for name in names})


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_query_matches_sql(query: Query, spark: SparkSession, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result_df = query(spark, data_dir)
    expected = connection.sql(get_expected_sql(query))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(chance: random.Random, count: int) -> str:
    """Generate a single line of random sentences totalling ``count`` words."""
    tokens = [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3)))
        for _ in range(count)
    ]
    return " ".join(
        word + "." * (chance.random() < 0.1) for word in tokens
    ).capitalize()


def junk(chance: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or pipe-delimited like a menu."""
    tokens = prose(chance, count).split()
    return chance.choice(
        ["!! ".join(tokens).upper(), "$$$ ".join(tokens), " | ".join(tokens)]
    )


def make_labelled_corpus(
    count: int,
) -> tuple[list[tuple[int, str]], list[tuple[int, int]]]:
    """Generate documents and their quality labels. About 25% are low quality."""
    rng = random.Random(3)
    labels = [(doc_id, int(rng.random() > 0.25)) for doc_id in range(count)]
    texts = [
        (prose if label else junk)(rng, rng.randint(60, 300)) for _, label in labels
    ]
    return list(enumerate(texts)), labels
