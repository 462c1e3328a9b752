"""Encode text as byte-level BPE token ids and decode ids back to bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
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
)
from salesmart.llm.columns import sanitize_text
from salesmart.llm.merges import PairTable, merge_pieces

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose token ids are merge ranks. Vocabulary size bounds the task payload."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: PairTable
    pattern: str

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a tokenizer from a file with a base64 token and its rank on each line.

        ``path`` defaults to ``DEFAULT_RANKS_FILE`` in the ``TOKENIZER_DIR`` folder. Executors do
        not need the file.
        """
        if path is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise ValueError(
                    f"Name a file of ranks, or set {TOKENIZER_DIR_ENV_VAR}"
                )
            path = Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANKS_FILE)
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Build a tokenizer from ranks covering all 256 bytes and a regex with no capture groups."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The vocabulary lacks the bytes {missing}")
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.large_binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, PairTable.of(ranks), pattern)

    def encode(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add or replace ``token_ids``, applying BPE merges within each match of the pattern.

        There are no special tokens. Null and empty texts produce an empty array. Rows are encoded
        independently, with no shuffle and no truncation of long texts or words.
        """
        return with_computed_columns(
            docs, sanitize_text(text_col), "token_ids array<int>", self._encoded
        )

    def decode(self, docs: DataFrame, *, ids_col: str = "token_ids") -> DataFrame:
        """Add or replace the ``decoded`` bytes, which are valid UTF-8 if the ids cover a full text.

        The result is null if the array is null or contains a null or out-of-vocabulary id.
        """
        return with_computed_columns(
            docs, F.col(ids_col), "decoded binary", self._decoded
        )

    def _encoded(self, texts: pa.Array) -> ComputedColumns:
        pretokenize = regex.compile(self.pattern).findall
        matches = [pretokenize(text) for text in texts.to_pylist()]
        pieces = TokenizedTexts.of_lists(pa.array(matches, pa.list_(pa.large_string())))

        # Merge only distinct pieces. A piece already in the vocabulary starts as a single token.
        data, sizes = to_byte_buffer(pieces.distinct)
        ids = self.byte_ids[data]
        starts = counts_to_offsets(sizes)[:-1]
        vocab_ids = pc.index_in(pieces.distinct.cast(pa.large_binary()), self.tokens)
        is_token = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        ids[starts[is_token]], sizes[is_token] = vocab_ids.drop_null().to_numpy(), 1
        ids, sizes = merge_pieces(ids[concat_ranges(starts, sizes)], sizes, self.pairs)

        token_ids = ids[
            concat_ranges(counts_to_offsets(sizes)[pieces.codes], sizes[pieces.codes])
        ]
        return {
            "token_ids": to_list_array(token_ids, pieces.total(sizes[pieces.codes]))
        }

    def _decoded(self, id_lists: pa.Array) -> ComputedColumns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        data, sizes = to_byte_buffer(tokens.fill_null(b""))
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded = to_binary_array(data, np.diff(counts_to_offsets(sizes)[offsets]))
        all_in_vocab = (
            np.diff(np.searchsorted(np.flatnonzero(sizes == 0), offsets)) == 0
        )
        return {
            "decoded": pc.if_else(
                pc.and_(id_lists.is_valid(), all_in_vocab), decoded, None
            )
        }
