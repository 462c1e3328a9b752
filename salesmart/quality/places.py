"""Standardise city names across the customer, seller and geolocation tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import place_key
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import union_all
from salesmart.workspace import materialize


def conform_city_names(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Map each spelling to the most common one with the same ``city_key`` in the same state.

    The key ignores case, accents and punctuation, but not misspellings. Spellings are aggregated
    first, so each is normalised only once.
    """
    addresses = union_all(
        df.select(
            F.upper(F.trim(f"{prefix}_state")).alias("state"),
            F.col(f"{prefix}_city").alias("city"),
        )
        for prefix, df in (
            ("customer", customers),
            ("seller", sellers),
            ("geolocation", geolocation),
        )
    )
    spellings = materialize(
        addresses.groupBy("state", "city")
        .agg(F.count("*").alias("row_count"))
        .withColumn("city_key", place_key("city"))
        .filter(F.col("city_key") != "")
    )
    canonical = spellings.groupBy("state", "city_key").agg(
        F.min_by("city", F.struct(-F.col("row_count"), "city")).alias("canonical_city")
    )
    return skew_join(spellings, canonical, ["state", "city_key"], match_nulls=True)


def find_misspellings(spellings: DataFrame, min_frequency_ratio: int = 10) -> DataFrame:
    """Find conformed city names that are one edit away from a far more common name in their state.

    An edit is an insertion, deletion, substitution or adjacent transposition. To avoid pairwise
    comparison, each name is expanded into single-edit patterns, and only the most common name is
    kept per pattern. ``meant_key`` is the suggested correction: the most common name that shares a
    pattern with the rare one.
    """
    names = spellings.groupBy("state", "city_key").agg(
        F.sum("row_count").alias("row_count")
    )
    positions = F.explode(F.sequence(F.lit(0), F.length("city_key")))
    patterns = names.withColumn("place", positions).withColumn(
        "pattern", F.explode(_single_edit_patterns(F.col("city_key"), F.col("place")))
    )
    join_keys = ["state", "place", "pattern"]
    by_frequency = F.struct((-F.col("row_count")).alias("rarity"), "city_key")
    most_common = patterns.groupBy(join_keys).agg(F.min(by_frequency).alias("meant"))
    return (
        skew_join(patterns, most_common, join_keys, match_nulls=True)
        .filter(-F.col("meant.rarity") >= min_frequency_ratio * F.col("row_count"))
        .groupBy(names.columns)
        .agg(
            F.min("meant")["city_key"].alias("meant_key"),
            (-F.min("meant")["rarity"]).alias("meant_rows"),
        )
    )


def _single_edit_patterns(name: Column, pos: Column) -> Column:
    """Build the insertion, substitution and transposition patterns for ``name`` at ``pos``.

    Keys contain no punctuation, so the markers cannot collide with real characters. The patterns
    are hashed to avoid shuffling a full-length pattern for every character of a long name.
    """
    first, second = (F.substring(name, pos + offset, 1) for offset in (1, 2))
    sorted_pair = F.concat(
        F.least(first, second), F.lit("/"), F.greatest(first, second)
    )
    return F.array(
        *(
            F.xxhash64(
                F.concat(
                    F.left(name, pos), marker, F.substr(name, pos + num_replaced + 1)
                )
            )
            for num_replaced, marker in enumerate([F.lit("?"), F.lit("?"), sorted_pair])
        )
    )
