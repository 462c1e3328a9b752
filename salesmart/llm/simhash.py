"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within a small Hamming distance are within an even smaller distance in at least
one segment (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012). Each segment therefore has its own index. A fingerprint probes a small Hamming ball around
each of its segments, then verifies the full distance to each candidate. Only distinct fingerprints
are searched, so a group of exact duplicates costs the same as one document.

Null, empty and blank texts have fingerprint zero and are matched like any others. Texts are never
truncated before hashing. Empty input produces an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import ComputedColumns, with_computed_columns
from salesmart.llm.columns import document_key, sanitize_text, get_unused_column_name
from salesmart.operators.components import connected_components, relabel
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import union_all
from salesmart.workspace import materialize

BITS = 64
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEY = ["segment", "value"]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum ID in the row's connected component, and is null only if every
    ID in the component is null. Duplicate rows are preserved. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    component_ids = members.groupBy("component").agg(
        F.min("document.id").alias("component_id")
    )
    labelled = skew_join(members, component_ids, "component")
    return labelled.select(
        F.col("document.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the first row of each near-duplicate group, ordered by ``columns.document_key``.

    All columns are preserved. Ties between rows with the same ID and text are broken arbitrarily.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    key = get_unused_column_name(docs, "document")
    canonical = materialize(
        members.groupBy("component", "document")
        .count()
        .groupBy("component")
        .agg(F.min(F.struct("document", "count")).alias("first"))
        .select(
            F.col("first.document").alias(key),
            (F.col("first.count") > 1).alias("repeated"),
        )
    )
    keyed = docs.withColumn(key, document_key(id_col, text_col))
    deduped = skew_join(
        keyed, canonical.filter(~F.col("repeated")).select(key), key, "left_semi"
    )
    dup_keys = canonical.filter("repeated").select(key)
    if not dup_keys.isEmpty():
        deduped = deduped.union(
            skew_join(keyed, dup_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def with_fingerprint(
    docs: DataFrame, *, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint``, the strict bitwise majority of the text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words``
    consecutive words joined by spaces; a shorter text forms a single shingle. Shingles are hashed
    with XXH64 using seed 42.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_texts(texts: pa.Array) -> ComputedColumns:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": [
                _compute_fingerprint(text, shingle_words) for text in encoded
            ]
        }

    return with_computed_columns(
        docs, sanitize_text(text_col), "fingerprint bigint", hash_texts
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    segments: int = 2,
    crowd: int | None = None,
) -> DataFrame:
    """Return every fingerprint pair ``a``, ``b`` within ``max_distance`` bits, at least once.

    ``fingerprints`` must have a single column of distinct values, and is read several times.
    Buckets with more than ``crowd`` entries are not scanned: their members probe the full 64-bit
    Hamming ball instead, which finds the same pairs. The default threshold uses this fallback only
    where it is cheaper, which bounds the work per fingerprint for any number of near duplicates.
    """
    if max_distance < 0 or not 1 <= segments <= BITS:
        raise ValueError(
            f"The distance must not be negative, and segments must be 1 to {BITS}"
        )
    if crowd is None:
        crowd = min(sum(comb(BITS, flips) for flips in range(max_distance + 1)), 2**62)
    queries = fingerprints.toDF("a")
    entries = fingerprints.toDF("b")
    segs = _build_segments(segments, max_distance)

    index = union_all(seg.buckets(entries) for seg in segs)
    bucket_sizes = index.groupBy(_BUCKET_KEY).count()
    hot_keys = materialize(
        bucket_sizes.filter(F.col("count") > crowd).select(_BUCKET_KEY)
    )
    # Matching is symmetric, so only probe from the side with the greater or equal segment value.
    probes = union_all(
        seg.ball(queries).filter(F.col("value") <= seg.of("a")) for seg in segs
    )
    candidates = skew_join(
        probes, skew_join(index, hot_keys, _BUCKET_KEY, "left_anti"), _BUCKET_KEY
    )

    if not hot_keys.isEmpty():
        all_bits = _Segment(0, BITS, max_distance)
        members = skew_join(index, hot_keys, _BUCKET_KEY, "left_semi").select(
            F.col("b").alias("a")
        )
        fallback = skew_join(
            all_bits.ball(members.distinct()), all_bits.buckets(entries), _BUCKET_KEY
        )
        candidates = candidates.unionByName(fallback)
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return candidates.filter(distance.between(1, max_distance)).select("a", "b")


@dataclass(frozen=True)
class _Segment:
    """The bit range [``start``, ``stop``) of a fingerprint, with its Hamming search ``radius``."""

    start: int
    stop: int
    radius: int

    def of(self, fingerprint: str) -> Column:
        return F.shiftrightunsigned(
            F.shiftleft(fingerprint, BITS - self.stop), BITS - self._width
        )

    def buckets(self, fingerprints: DataFrame) -> DataFrame:
        (col_name,) = fingerprints.columns
        return fingerprints.withColumns(
            {"segment": F.lit(self.start), "value": self.of(col_name)}
        )

    def ball(self, fingerprints: DataFrame) -> DataFrame:
        """Enumerate each bucket within the Hamming radius exactly once per fingerprint.

        Bits are flipped in ascending order; a bit index equal to the width means no flip.
        """
        probes = self.buckets(fingerprints).withColumn("bit", F.lit(-1))
        bit, width = F.col("bit"), F.lit(self._width)
        mask = F.when(
            bit < width, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        )
        for _ in range(self.radius):
            probes = probes.withColumn(
                "bit", F.explode(F.sequence(F.least(bit + 1, width), width))
            )
            probes = probes.withColumn(
                "value", F.col("value").bitwiseXOR(mask.otherwise(0))
            )
        return probes.drop("bit")

    @property
    def _width(self) -> int:
        return self.stop - self.start


def _build_segments(num_segments: int, max_distance: int) -> list[_Segment]:
    """Build segments with the smallest radii that find every pair within ``max_distance``."""
    radius, remainder = divmod(max_distance, num_segments)
    bounds = pairwise(BITS * i // num_segments for i in range(num_segments + 1))
    segments = [
        _Segment(*bits, radius - (i > remainder)) for i, bits in enumerate(bounds)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        document_key(id_col, text_col).alias("document"), F.col(text_col).alias("text")
    )
    hashed = materialize(
        with_fingerprint(texts, shingle_words=shingle_words).drop("text")
    )
    fingerprints = materialize(hashed.select("fingerprint").distinct())
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )
    return relabel(
        hashed.withColumn("component", F.col("fingerprint")), "component", components
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(42)
    )
    votes, num_shingles = np.zeros(BITS, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * votes > num_shingles).view("<i8")[0])
