"""Normalisation of labels, place names and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column

# Spark has no Unicode normalisation function, but bundles ICU for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _normalize_unicode(text: ColumnOrName, method: str) -> Column:
    text = as_column(text)
    normalized = F.java_method(F.lit(_NORMALIZER), F.lit(method), text, F.lit(False))
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(has_non_ascii, normalized).otherwise(text)


def composed(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFC."""
    return _normalize_unicode(text, "compose")


def normalize_nfd(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFD."""
    return _normalize_unicode(text, "decompose")


def label(text: ColumnOrName) -> Column:
    """Trim and lowercase a status or type label, defaulting to ``unknown`` if null or blank."""
    return F.coalesce(F.nullif(F.lower(F.trim(text)), F.lit("")), F.lit("unknown"))


def place_key(name: ColumnOrName) -> Column:
    """Normalise a place name to a lowercase key without accents, punctuation or extra spaces."""
    unaccented = F.lower(F.regexp_replace(normalize_nfd(name), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " "))


def words(*texts: ColumnOrName) -> Column:
    """Tokenize texts into lowercase, NFC-normalised runs of letters, skipping null inputs."""
    text = F.lower(composed(F.concat_ws(" ", *texts)))
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
