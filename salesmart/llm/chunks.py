"""Apply NumPy and Arrow functions to a column in bounded chunks, regardless of batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.llm.columns import get_unused_column_name

# Maximum bytes (or list elements) and rows per chunk. An oversized row gets its own chunk.
CHUNK_SIZE = 2**19
CHUNK_ROWS = 2**12

ComputedColumns = Mapping[str, pa.Array | np.ndarray | Sequence]


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive chunk slices of a string or list array without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = counts_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_SIZE, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], ComputedColumns],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``source``.

    Columns with the same names are replaced. Only ``source`` leaves the JVM; there is no shuffle.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch):
                computed = compute(batch[chunk])
                columns = [
                    pa.array(computed[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(compute_chunks, struct).asNondeterministic()
    temp_col = get_unused_column_name(df, "computed")
    df = df.withColumn(temp_col, compute_udf(source))
    return df.withColumns({name: F.col(temp_col)[name] for name in struct.names}).drop(
        temp_col
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded tokens (words, lines or other pieces) for a chunk of texts.

    Token ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``. Text ``t`` has
    ``counts[t]`` tokens.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, counts: np.ndarray) -> TokenizedTexts:
        """Build from a flat token array and the token count of each text."""
        encoded = values.dictionary_encode()
        text_ids = np.repeat(np.arange(len(counts)), counts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            text_ids,
            counts,
        )

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> TokenizedTexts:
        """Build from one token list per text, dropping empty strings."""
        values = token_lists.flatten()
        non_empty = pc.binary_length(values).to_numpy() > 0
        offsets = counts_to_offsets(token_lists.value_lengths().to_numpy())
        return cls.of(
            values.filter(non_empty), np.diff(counts_to_offsets(non_empty)[offsets])
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        sums = np.zeros(len(self.counts), np.result_type(values, np.int64))
        non_empty = self.counts > 0
        starts = counts_to_offsets(self.counts)[:-1][non_empty]
        sums[non_empty] = np.add.reduceat(values, starts, dtype=sums.dtype)
        return sums


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return TokenizedTexts.of_lists(pc.ascii_split_whitespace(texts))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the byte length of each."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """Split bytes into binary values of the given sizes; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(counts_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
