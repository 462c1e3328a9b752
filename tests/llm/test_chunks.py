"""Tests for splitting batches into chunks and adding computed columns."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from salesmart.llm.chunks import (
    CHUNK_ROWS,
    CHUNK_SIZE,
    to_byte_buffer,
    iter_chunk_slices,
    with_computed_columns,
    split_words,
)
from salesmart.llm.columns import sanitize_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import get_final_plan


def with_sizes(df):
    def compute_sizes(texts):
        return {"size": pc.utf8_length(texts)}

    return with_computed_columns(df, sanitize_text("text"), "size int", compute_sizes)


def test_chunks_are_bounded_and_oversized_text_gets_own_chunk():
    texts = pa.array(
        ["a" * 1000] * 600 + ["b" * 2 * CHUNK_SIZE] + [""] * (CHUNK_ROWS + 1)
    )
    bounds = [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts)]
    first_end, end = CHUNK_SIZE // 1000, len(texts)
    assert bounds == [
        (0, first_end),
        (first_end, 600),
        (600, 601),
        (601, end - 1),
        (end - 1, end),
    ]


def test_split_words_and_byte_buffer_handle_sliced_arrays():
    texts = pa.array(["skipped", *EDGE_CASE_TEXTS[1:]])[1:]
    actual = split_words(texts)
    expected = [words(text) for text in EDGE_CASE_TEXTS[1:]]
    assert actual.counts.tolist() == list(map(len, expected))
    assert actual.distinct.take(actual.codes).to_pylist() == sum(expected, [])
    assert to_byte_buffer(texts)[0].tobytes() == "".join(EDGE_CASE_TEXTS[1:]).encode()


def test_downstream_filter_does_not_reevaluate_udf(spark):
    filtered_df = with_sizes(documents(spark, enumerate(EDGE_CASE_TEXTS))).filter(
        "size > 1"
    )
    assert get_final_plan(filtered_df).count("ArrowEvalPython") == 1


def test_computed_columns_overwrite_only_same_named_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "abc")]), "SIZE", "_computed"
    )
    assert tuple(with_sizes(docs_df).first()) == (1, "abc", 3, "_computed")


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert with_sizes(df).select("size").first()[0] == 3
