"""Corpus operators configured with production parameters and run on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bpe import Tokenizer
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.html_examples import build_example_pages
from salesmart.llm.html_extraction import extract_main_text, train_extractor
from salesmart.llm.kernel_quality import score_quality
from salesmart.llm.language_model import score_language
from salesmart.llm.lines import remove_repeated_lines
from salesmart.llm.personal_data import PII_TYPES, find_personal_data
from salesmart.llm.quality_rules import NgramModel, apply_quality_rules
from salesmart.llm.simhash import find_near_duplicate_groups
from salesmart.llm.tables import read_table, read_texts
from salesmart.llm.urls import ALLOW, BLOCK, apply_url_rules

# URL filtering rules for the sample crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
MIN_QUALITY_SCORE = 0.3


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_texts(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and list them as start:end."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    removed_runs = _format_structs(F.col("removed_runs"), "start", "end").alias(
        "removed_runs"
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines", removed_runs)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    model = NgramModel.fit(
        *(read_table(spark, folder, name) for name in ("documents", "labels"))
    )
    verdicts = apply_quality_rules(read_texts(spark, folder, "documents"), model)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded bytes."""
    tokenizer = Tokenizer.load()
    decoded = tokenizer.decode(tokenizer.encode(read_texts(spark, folder, "documents")))
    token_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise benchmark contamination per document: overlapping words and matched items."""
    docs = read_texts(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word- and byte-level log10 probability, training on an 80% split."""
    scored = score_language(read_texts(spark, folder, "documents"), ~_is_in_fold(1))
    held_out = (~F.col("training")).alias("held_out")
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", held_out, *count_cols, "base_score", "score", "bits_per_byte"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and hash each document's unobfuscated PII spans; list all spans as kind:start:end."""
    detected = find_personal_data(read_texts(spark, folder, "documents"))
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(pii_type: str) -> Column:
        return F.size(
            F.filter(plain_spans, lambda span: span["kind"] == pii_type)
        ).cast("bigint")

    return detected.select(
        "doc_id",
        *(count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES),
        F.sha2(_format_structs(plain_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, training on an 80% label split."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_in_fold(0))
    scored = score_quality(read_texts(spark, folder, "documents"), train_labels)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    held_out = _is_in_fold(0).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, "ridge_score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, one block per line."""
    tree = train_extractor(build_example_pages(spark))
    extracted = extract_main_text(read_texts(spark, folder, "pages"), tree)
    return extracted.select("page_id", "url", "text", "n_chars")


def _is_in_fold(fold: int) -> Column:
    """Check whether a document is in the given one of five hash folds. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def _format_structs(structs: Column, *fields: str) -> Column:
    def format_struct(struct: Column) -> Column:
        return F.concat_ws(":", *(struct[field] for field in fields))

    return F.array_join(F.transform(structs, format_struct), ",")
