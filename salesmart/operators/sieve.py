"""Bloom filters that prune rows before a shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators import Keys, key_list
from salesmart.operators.joins import semi_join_batch, anti_join
from salesmart.operators.sizes import fits_broadcast
from salesmart.workspace import materialize

_WORDS = 2**19
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over a set of keys, including null, with no false negatives.

    Matches need an exact check to remove false positives. The bitmap has at most ``_WORDS`` rows of
    64 bits, so it is safe to broadcast: tens of millions of keys only raise the false positive rate.
    The key columns must have the same names and types wherever the filter is used.
    """

    words: DataFrame
    keys: list[str]

    @classmethod
    def of(cls, df: DataFrame, on: Keys) -> BloomFilter:
        """Build a Bloom filter from the keys in ``df``."""
        keys = key_list(on)
        return cls(_build_bitmap_words(df, F.xxhash64(*keys)), keys)

    @classmethod
    def of_repeats(cls, df: DataFrame, on: Keys) -> BloomFilter:
        """Build a Bloom filter from the duplicate keys in ``df``, shuffling only key hashes."""
        keys = key_list(on)
        counts = df.groupBy(F.xxhash64(*keys).alias("digest")).count()
        return cls(
            _build_bitmap_words(counts.filter(F.col("count") > 1), F.col("digest")),
            keys,
        )

    def stored(self) -> BloomFilter:
        """Return a materialized copy of the filter for reuse across jobs."""
        return replace(self, words=materialize(self.words, compact=True))

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key may be in the filter."""
        word_index, mask = _word_index_and_mask(F.xxhash64(*self.keys))
        joined = df.join(F.broadcast(self.words), word_index == F.col("_word"), "left")
        might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.withColumn(name, might_contain).drop("_word", "_bits")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into possible matches and definite non-matches. A key's rows stay together."""
        marked = self.mark(df, "_caught")
        return marked.filter("_caught").drop("_caught"), marked.filter(
            "NOT _caught"
        ).drop("_caught")

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df)[0]


def bloom_prefilter(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Prefilter ``table`` to a superset of the rows matching ``batch``, to avoid a full shuffle.

    Skipped if Spark can broadcast the keys, or if the key types differ and would hash differently.
    """
    keys = batch.select(key_list(on))
    if fits_broadcast(keys) or keys.dtypes != table.select(keys.columns).dtypes:
        return table
    return BloomFilter.of(keys, on).caught(table)


def bloom_semi_join(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Null-safe semi join against a small batch, shuffling very few non-matching rows."""
    return semi_join_batch(
        BloomFilter.of(batch, on).caught(table), batch, on, match_nulls=True
    )


def bloom_anti_join(table: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Return the rows ``bloom_semi_join`` excludes, scanning twice to avoid a full shuffle."""
    candidates, unmatched = BloomFilter.of(batch, on).split(table)
    return unmatched.unionByName(anti_join(candidates, batch, on, match_nulls=True))


def reduce_duplicate_keys(
    df: DataFrame, on: Keys, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce by key on a table with few duplicates. ``reducer`` must be a no-op for unique keys.

    The table is scanned three times, and only rows with duplicate keys are shuffled.
    """
    candidates, unique = BloomFilter.of_repeats(df, on).split(df)
    return unique.unionByName(reducer(candidates))


def _build_bitmap_words(df: DataFrame, key_hash: Column) -> DataFrame:
    word_index, mask = _word_index_and_mask(key_hash)
    return df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive the word index from a hash's low bits and the bit mask from its high bits."""
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for i in range(1, _BITS_PER_KEY + 1):
        position = F.shiftright(key_hash, 64 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
    return key_hash.bitwiseAND(_WORDS - 1), mask
