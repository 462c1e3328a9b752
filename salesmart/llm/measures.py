"""Compute exact word, symbol and repetition counts for texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.chunks import TokenizedTexts, to_byte_buffer, factorize_keys

SYMBOLS = b"#*$%&|<>"


def compute_text_metrics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the following metrics for each text in a chunk, given its words:

    - ``n_words``: number of words;
    - ``word_chars``: number of code points in those words;
    - ``n_symbols``: number of characters that are in ``SYMBOLS``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by a trigram that repeats within the text.
    """
    return {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": count_bytes_by_class(texts, [SYMBOLS])[:, 0],
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeats(words),
    }


def count_bytes_by_class(texts: pa.Array, classes: Sequence[bytes]) -> np.ndarray:
    """Count bytes per text (row) and byte class (column). The classes must be disjoint."""
    num_bins = len(classes) + 1
    byte_to_class = np.full(256, len(classes), np.uint8)
    for class_index, class_bytes in enumerate(classes):
        byte_to_class[list(class_bytes)] = class_index
    data, sizes = to_byte_buffer(texts)
    flat_indices = np.repeat(
        np.arange(len(texts)) * num_bins, sizes
    ) + byte_to_class.take(data)
    return np.bincount(flat_indices, minlength=len(texts) * num_bins).reshape(
        -1, num_bins
    )[:, :-1]


def flag_duplicates(tokens: TokenizedTexts) -> np.ndarray:
    """Return a mask of the tokens that duplicate an earlier token in the same text."""
    codes = factorize_keys(tokens.owners * len(tokens.distinct) + tokens.codes)
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    )
    return lines.total(flag_duplicates(lines) & is_non_blank[lines.codes])


def _count_words_in_repeats(words: TokenizedTexts) -> np.ndarray:
    codes = words.codes
    text_indices = words.owners
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids = factorize_keys(
        (text_indices * vocab_size + codes)[starts] * vocab_size + codes[starts + 1]
    )
    trigram_ids = factorize_keys(bigram_ids * vocab_size + codes[starts + 2])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeat = np.zeros(len(codes), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    return words.total(in_repeat)
