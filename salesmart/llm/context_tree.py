"""Byte-level context-tree weighting (CTW), computed from a table of n-gram counts.

Each byte is predicted bit by bit. A tree node is a context of up to ``depth`` bytes plus the bit
prefix of the current byte, and predicts the next bit with the Krichevsky-Trofimov (KT) estimator.
Its weighted probability is the mean of its own KT probability and the product of its children's
weighted probabilities (Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic
properties", 1995). These depend only on counts, not on sequence order, so tasks can count
independently. A bit's probability is the factor by which it would change the root's weighted
probability, which mixes the estimates at all depths.

An n-gram is packed into an integer, with the predicted byte lowest and its context in the higher
bytes. A node path uses the same encoding, with a leading 1 and the bit prefix in the lowest byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import TokenizedTexts, to_byte_buffer, counts_to_offsets
from salesmart.operators.sizes import get_shuffle_partitions

# This byte never occurs in UTF-8, so it serves as both the end-of-text marker and start padding.
BOUNDARY = 0xFF
MAX_DEPTH = 6
# Subtrees rooted at this depth are weighted on executors. There are at most 65,535 nodes above it.
SUBTREE_DEPTH = 2
_NODE_SUM_COLUMNS = ("zeros", "ones", "below")


def extract_byte_ngrams(texts: pa.Array, depth: int) -> TokenizedTexts:
    """Return one n-gram per byte of each text, plus one for the end-of-text marker."""
    data, sizes = to_byte_buffer(texts)
    offsets = counts_to_offsets(sizes)
    symbols = np.insert(data, offsets[1:], BOUNDARY)
    starts = offsets[:-1] + np.arange(len(sizes))
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(depth + 1):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[starts] = BOUNDARY
    return TokenizedTexts.of(pa.array(ngrams.view("<i8").ravel()), sizes + 1)


def compute_ngram_probabilities(counts_df: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram (``unit``) with its ``uses`` and log10 probability (``score``).

    ``counts_df`` comes from ``units.count_units`` and is read twice: once to aggregate subtree
    statistics for the top of the tree, and once to mix the top's predictions into each subtree's.
    A subtree holds the distinct n-grams that share their last two context bytes, so its size does
    not depend on n-gram frequency.
    """
    context = F.shiftright("unit", 8).bitwiseAND(256**SUBTREE_DEPTH - 1)
    subtrees = counts_df.groupBy(
        F.pmod(F.xxhash64(context), 4 * get_shuffle_partitions(counts_df)).alias("part")
    )
    subtree_depths = range(depth, SUBTREE_DEPTH - 1, -1)

    def aggregate_subtrees(ngrams: pa.Table) -> pa.Table:
        roots = (
            _propagate_weights(_build_leaves(ngrams, bit)[0], subtree_depths)[0]
            for bit in range(8)
        )
        return pa.concat_tables(
            root.merged(SUBTREE_DEPTH - 1)[0].as_table() for root in roots
        )

    partial_sums_df = subtrees.applyInArrow(
        aggregate_subtrees, "path bigint, zeros double, ones double, below double"
    )
    totals_df = partial_sums_df.groupBy("path").agg(
        *(F.sum(name).alias(name) for name in _NODE_SUM_COLUMNS)
    )
    top_nodes = _Nodes.of(totals_df.toArrow().sort_by("path"))
    paths, (_, top_probs, residual_weights) = top_nodes.paths, _propagate_weights(
        top_nodes, range(SUBTREE_DEPTH - 1, -1, -1)
    )

    def score_ngrams(ngrams: pa.Table) -> pa.Table:
        scores = np.zeros(len(ngrams))
        for bit in range(8):
            leaves, bit_values = _build_leaves(ngrams, bit)
            subtree_probs = _propagate_weights(leaves, subtree_depths)[1][
                np.arange(len(ngrams)), bit_values
            ]
            top_idx = np.searchsorted(paths, leaves.paths % 256**SUBTREE_DEPTH)
            scores += np.log10(
                top_probs[top_idx, bit_values]
                + residual_weights[top_idx] * subtree_probs
            )
        return pa.table(
            {"unit": ngrams["unit"], "uses": ngrams["uses"], "score": scores}
        )

    return subtrees.applyInArrow(score_ngrams, "unit bigint, uses bigint, score double")


@dataclass(frozen=True)
class _Nodes:
    """Tree nodes with 0/1 bit ``counts`` and their children's log weighted probability (``below``)."""

    paths: np.ndarray
    counts: np.ndarray
    below: np.ndarray | None

    @classmethod
    def of(cls, table: pa.Table) -> _Nodes:
        paths, zeros, ones, child_log_probs = (
            table[name].to_numpy() for name in ("path", *_NODE_SUM_COLUMNS)
        )
        return cls(paths, np.column_stack([zeros, ones]), child_log_probs)

    def as_table(self) -> pa.Table:
        return pa.table(
            [self.paths, *self.counts.T, self.below], ["path", *_NODE_SUM_COLUMNS]
        )

    def merged(self, depth: int) -> tuple[_Nodes, np.ndarray]:
        """Group nodes by context truncated to ``depth`` bytes; return the sums and group indices."""
        paths, parents = np.unique(self.paths % 256 ** (depth + 1), return_inverse=True)
        counts = np.column_stack(
            [np.bincount(parents, bit_counts) for bit_counts in self.counts.T]
        )
        child_log_probs = (
            None if self.below is None else np.bincount(parents, self.below)
        )
        return _Nodes(paths, counts, child_log_probs), parents


def _build_leaves(ngrams: pa.Table, bit: int) -> tuple[_Nodes, np.ndarray]:
    """Return each n-gram's leaf node and bit value at position ``bit`` (0 is most significant)."""
    units = ngrams["unit"].to_numpy()
    bit_values = units >> (7 - bit) & 1
    paths = units & ~0xFF | (units & 0xFF | 0x100) >> (8 - bit)
    counts = ngrams["trained"].to_numpy()[:, None] * np.column_stack(
        [1 - bit_values, bit_values]
    )
    return _Nodes(paths, counts, None), bit_values


def _propagate_weights(
    nodes: _Nodes, depths: range
) -> tuple[_Nodes, np.ndarray, np.ndarray]:
    """Propagate weighted probabilities up through ``depths`` and return the ancestor nodes reached.

    For each input node, also return the contribution of those depths to the probabilities of 0 and
    1, and the residual weight assigned to deeper levels.
    """
    ancestors = np.arange(len(nodes.paths))
    mixture_probs = np.zeros((len(ancestors), 2))
    residual_weights = np.ones(len(ancestors))
    for depth in depths:
        nodes, parents = nodes.merged(depth)
        ancestors = parents[ancestors]
        log_kt = _log_block_probability(nodes.counts)
        if nodes.below is None:
            log_weighted = log_kt
            weights = np.ones(len(log_kt))
        else:
            log_total = np.logaddexp(log_kt, nodes.below)
            log_weighted = log_total - math.log(2)
            weights = np.exp(log_kt - log_total)
        estimates = (nodes.counts + 0.5) / (nodes.counts.sum(axis=1, keepdims=True) + 1)
        mixture_probs += weights[ancestors, None] * (
            estimates[ancestors] - mixture_probs
        )
        residual_weights *= 1 - weights[ancestors]
        nodes = _Nodes(nodes.paths, nodes.counts, log_weighted)
    return nodes, mixture_probs, residual_weights


def _log_block_probability(counts: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a sequence with the given counts of zeros and ones."""
    gamma_args = np.column_stack([counts + 0.5, counts.sum(axis=1) + 1])
    unique_args, inverse = np.unique(gamma_args.ravel(), return_inverse=True)
    lgamma_zeros, lgamma_ones, lgamma_total = (
        np.fromiter(map(math.lgamma, unique_args), float)[inverse].reshape(-1, 3).T
    )
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
