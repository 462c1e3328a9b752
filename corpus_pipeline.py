"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the output of the previous stage, and the directory containing the
corpus tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.files import VersionedFolder
from salesmart.llm.bpe import Tokenizer
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.lines import remove_repeated_lines
from salesmart.llm.quality_rules import NgramModel, apply_quality_rules
from salesmart.llm.simhash import drop_near_duplicates
from salesmart.llm.tables import repartition_single_file, read_table
from salesmart.session import build_session
from salesmart.workspace import new_folder_path, tidy


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text.

    The n-gram model is trained on the ``documents`` and ``labels`` tables in ``sf_dir``.
    """
    model = NgramModel.fit(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    evaluated_df = apply_quality_rules(
        _pack_columns(repartition_single_file(docs)), model
    )
    return _unpack_columns(evaluated_df.filter("kept"), docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified text. Null and empty texts pass through unchanged.
    """
    is_changed = F.col("n_removed_lines") > 0
    cleaned_df = remove_repeated_lines(_pack_columns(docs)).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("others.n_chars"))
    others = F.col("others").withField("n_chars", n_chars)
    return _unpack_columns(cleaned_df.withColumn("others", others), docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null texts are kept."""
    flagged_df = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter(~F.col("contaminated")), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = Tokenizer.load().encode(repartition_single_file(docs))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet and read by the next, so losing an executor
    recomputes at most part of one stage. Temporary files are removed once the output is written.

    Output goes to ``root``, or by default to a new directory under ``spark.checkpoint.dir``. To
    resume an interrupted run, pass the same ``root``. Completed stages are skipped, so use a new
    root whenever the input tables change.
    """
    root = root or new_folder_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = VersionedFolder(spark, f"{root}/{name}")
        if checkpoint.current() is None:
            with tidy(spark), checkpoint.new_version() as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(checkpoint.require_current())
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, and print each stage's document count and output path."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("--tables", required=True, help="folder of NAME.parquet tables")
    parser.add_argument(
        "--root", required=True, help="shared folder for the stages' results"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    run(spark, args.tables, args.root)
    for name, _ in STAGES:
        path = VersionedFolder(spark, f"{args.root}/{name}").require_current()
        print(name, spark.read.parquet(path).count(), path)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operators cannot overwrite them."""
    other_columns = (
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    )
    return docs.select("doc_id", "text", F.struct(*other_columns).alias("others"))


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = (
        F.col(name) if name == "text" else F.col("others")[name]
        for name in original_df.columns
    )
    return packed_df.select(*columns).toDF(*original_df.columns)


if __name__ == "__main__":
    main()
