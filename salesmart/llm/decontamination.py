"""Detect benchmark contamination in documents using word-level Wu-Manber search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import (
    ComputedColumns,
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    with_computed_columns,
    split_words,
)
from salesmart.llm.columns import sanitize_text, get_unused_column_name
from salesmart.llm.wu_manber import PatternSet
from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import OrderedGroups
from salesmart.operators.rows import total, union_all
from salesmart.workspace import materialize

# Lowercases ASCII letters and maps non-alphanumeric ASCII bytes to spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 2**22,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    sequence of ``window`` consecutive words in a benchmark item is a search pattern; shorter items
    are matched in full. ``hit_words`` holds the zero-based positions of the words in any match.
    ``item_ids`` holds the distinct IDs of the matched items, as sorted strings.

    Null and empty texts in either input have no words. All items that share a matched window are
    reported; an item with a null ID contributes to ``hit_words`` but not to ``item_ids``. Each row
    is searched independently and in full. An empty benchmark produces no matches, and an empty
    ``docs_df`` produces an empty result.

    Tasks receive at most ``block_bytes`` of the benchmark, plus one item, at a time. A benchmark
    within that size needs one scan and no shuffle; a larger one needs a scan per block and a join.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items_df = benchmark_df.select(
        F.col(item_id_col).cast("string"), sanitize_text(item_text_col)
    )
    first_block, *remaining_blocks = _split_into_blocks(
        items_df.toDF("id", "text"), block_bytes
    )

    def add_matches(df: DataFrame, block: DataFrame) -> DataFrame:
        index = _WindowIndex.of(block.toArrow(), window)
        return with_computed_columns(
            df, sanitize_text(text_col), _MATCH_SCHEMA, index.search
        )

    result_df = add_matches(docs_df, first_block)
    if remaining_blocks:
        join_key = get_unused_column_name(result_df, "digest")
        extra_hits_col = get_unused_column_name(result_df, "more")
        digest = F.sha2(sanitize_text(text_col), 256).alias(join_key)
        block_results = (
            add_matches(docs_df.select(text_col), block) for block in remaining_blocks
        )
        hit_dfs = (
            df.filter(F.size("hit_words") > 0).select(digest, *_HIT_COLUMNS)
            for df in block_results
        )
        hits_by_digest = union_all(
            materialize(df.distinct()) for df in hit_dfs
        ).groupBy(join_key)
        hit_arrays = F.struct(
            *(F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS)
        )
        result_df = skew_join(
            result_df.select("*", digest),
            hits_by_digest.agg(hit_arrays.alias(extra_hits_col)),
            join_key,
            "left",
        )
        merged_cols = {
            name: _sorted_union(F.col(name), F.col(extra_hits_col)[name])
            for name in _HIT_COLUMNS
        }
        result_df = result_df.withColumns(merged_cols).drop(join_key, extra_hits_col)
    return result_df.withColumn("contaminated", F.size("hit_words") > 0)


def _split_into_blocks(items_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    item_bytes = F.octet_length("text") + F.coalesce(F.octet_length("id"), F.lit(0)) + 1
    if items_df.agg(total(item_bytes)).first()[0] <= block_bytes:
        return [items_df]
    cumulative_df = (
        OrderedGroups.of(items_df.distinct(), [], ["id", "text"])
        .with_totals(size=item_bytes)
        .rows
    )
    assigned_df = materialize(
        cumulative_df.withColumn("block", F.floor(F.col("size.before") / block_bytes))
    )
    block_ids = [row.block for row in assigned_df.select("block").distinct().collect()]
    return [
        assigned_df.filter(F.col("block") == block_id).select("id", "text")
        for block_id in block_ids
    ]


def _sorted_union(values: Column, extra_values: Column) -> Column:
    return F.sort_array(F.array_union(values, F.coalesce(extra_values, F.array())))


def _split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    data, sizes = to_byte_buffer(texts)
    return split_words(
        to_binary_array(data.tobytes().translate(_NORMALISATION_TABLE), sizes).view(
            pa.large_string()
        )
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Index of the distinct word windows in benchmark items, encoded as ``vocabulary`` indices.

    Each window length has its own pattern set, so a short item does not reduce every shift distance.
    Window IDs are consecutive across all sets, and ``items`` maps each to the IDs of the items that
    contain that window.
    """

    vocabulary: pa.Array
    pattern_sets: list[PatternSet]
    items: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _WindowIndex:
        words = _split_normalised_words(items["text"].combine_chunks())
        codes = words.codes.astype(np.int32)
        offsets = counts_to_offsets(words.counts)
        lengths = np.minimum(words.counts, window)
        pattern_sets = []
        item_indices = [np.zeros(0, int)]
        counts = [np.zeros(0, int)]
        for length in np.unique(lengths[lengths > 0]):
            row_indices = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                offsets[row_indices], words.counts[row_indices] - length + 1
            )
            windows = sliding_window_view(codes, length)[starts]
            patterns, window_ids = np.unique(windows, axis=0, return_inverse=True)
            pattern_sets.append(PatternSet.of(patterns))
            item_indices.append(words.owners[starts[np.argsort(window_ids.ravel())]])
            counts.append(np.bincount(window_ids.ravel()))
        item_ids = (
            items["id"]
            .combine_chunks()
            .dictionary_encode()
            .take(np.concatenate(item_indices))
        )
        return cls(
            words.distinct,
            pattern_sets,
            to_list_array(item_ids, np.concatenate(counts)),
        )

    def search(self, texts: pa.Array) -> ComputedColumns:
        words = _split_normalised_words(texts)
        vocab_ids = pc.index_in(words.distinct, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        token_ids = vocab_ids.to_numpy()[words.codes]
        doc_indices = words.owners
        is_hit = np.zeros(len(token_ids), bool)
        id_offset = 0
        windows_by_doc: list[set[int]] = [set() for _ in range(len(texts))]
        for pattern_set in self.pattern_sets:
            n_patterns, length = pattern_set.patterns.shape
            starts, window_ids = pattern_set.search(token_ids)
            in_same_doc = doc_indices[starts] == doc_indices[starts + length - 1]
            starts, window_ids = (
                starts[in_same_doc],
                window_ids[in_same_doc] + id_offset,
            )
            for offset in range(length):
                is_hit[starts + offset] = True
            for doc_idx, window_id in zip(
                doc_indices[starts].tolist(), window_ids.tolist(), strict=True
            ):
                windows_by_doc[doc_idx].add(window_id)
            id_offset += n_patterns

        hits = np.flatnonzero(is_hit)
        word_positions = hits - counts_to_offsets(words.counts)[doc_indices[hits]]
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                word_positions.astype(np.int32), words.total(is_hit)
            ),
            "item_ids": [
                self._item_ids(window_ids) if window_ids else []
                for window_ids in windows_by_doc
            ],
        }

    def _item_ids(self, window_ids: set[int]) -> list[str]:
        return sorted(
            self.items.take(list(window_ids)).flatten().drop_null().unique().to_pylist()
        )
