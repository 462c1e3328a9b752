"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import document_key, sanitize_text, get_unused_column_name
from salesmart.llm.suffixes import find_longest_previous_matches, with_ordered_id
from salesmart.operators.joins import skew_join
from salesmart.workspace import materialize

_DIGEST_COLUMNS = ["high", "low"]


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 25,
    min_lines: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every run of whole lines that duplicates a run starting earlier in the corpus.

    Documents are ordered by ``columns.document_key``, and duplicates within a document also count.
    Lines are split on line feeds and must match exactly. A run starts at a non-blank line and
    extends as far as the match does. It is removed if it has at least ``min_lines`` lines and
    ``min_chars`` characters, excluding line feeds, so a short line such as "Yes." is removed only
    as part of a longer duplicate.

    Every row is returned with its deduplicated text, plus ``n_lines``, ``n_removed_lines`` and
    ``removed_runs`` (zero-based ``start`` and exclusive ``end``; runs may overlap), which replace
    existing columns of the same names. Null and empty texts have no lines and are unchanged; a
    fully duplicated text becomes empty. Rows with the same id and text are treated as one document
    and get the same result. Texts and runs have no length limit. Empty input returns an empty
    result.
    """
    key_col, repeats_col, result_col = (
        get_unused_column_name(docs, name) for name in ("document", "repeats", "cut")
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    repeats = _find_repeats_by_document(
        keyed_docs.select(key_col, sanitize_text(text_col)).toDF("document", "text")
    )
    rows = skew_join(keyed_docs, repeats.toDF(key_col, repeats_col), key_col, "left")

    def deduplicate_lines(lines: Column) -> Column:
        runs = _select_runs_to_remove(
            lines, F.coalesce(repeats_col, F.array()), min_chars, min_lines
        )
        return _evaluate_once(runs, lambda runs: _remove_runs(lines, runs))

    # Wrap in explode() so the text is rebuilt once, not again in every filter that references it.
    rows = rows.withColumn(
        result_col,
        F.explode(
            F.array(_evaluate_once(_lines(sanitize_text(text_col)), deduplicate_lines))
        ),
    )
    retained_lines = F.col(result_col)["kept"]
    line_count = F.col(result_col)["count"].cast("bigint")
    output_columns = {
        text_col: F.when(
            F.col(text_col).isNotNull(), F.array_join(retained_lines, "\n")
        ),
        "n_lines": line_count,
        "n_removed_lines": line_count - F.size(retained_lines),
        "removed_runs": F.col(result_col)["runs"],
    }
    return rows.withColumns(output_columns).drop(key_col, repeats_col, result_col)


def _find_repeats_by_document(texts: DataFrame) -> DataFrame:
    """Find the longest previously seen run starting at each line, grouped by document.

    Lines are identified by a 128-bit hash, so no text is shuffled. A unique line cannot be part of
    a repeat, so it gets no id and only terminates the preceding suffixes.
    """

    def hash_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        )

    hashed = texts.select(
        "document", F.transform(_lines(F.col("text")), hash_line).alias("lines")
    )
    documents = materialize(with_ordered_id(hashed.distinct(), ["document"], "doc"))
    lines = documents.select("doc", F.posexplode("lines").alias("offset", "line"))
    lines = lines.select("doc", "offset", "line.*")
    duplicate_hashes = (
        lines.groupBy(_DIGEST_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
        .select(_DIGEST_COLUMNS)
    )
    symbols = skew_join(
        lines,
        with_ordered_id(duplicate_hashes, _DIGEST_COLUMNS, "symbol"),
        _DIGEST_COLUMNS,
    ).drop(*_DIGEST_COLUMNS)

    start = F.col("offset")
    run = F.struct(start.alias("start"), (start + F.col("length")).alias("end"))
    repeats = find_longest_previous_matches(materialize(symbols))
    runs = repeats.groupBy("doc").agg(F.collect_list(run).alias("runs"))
    return runs.join(documents, "doc").select("document", F.sort_array("runs"))


def _lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _select_runs_to_remove(
    lines: Column, repeats: Column, min_chars: int, min_lines: int
) -> Column:
    """Select the maximal repeats that start at a non-blank line and meet the length thresholds.

    End offsets are non-decreasing, so containment is checked only against the previous run.
    """

    def drop_nested_runs(runs: Column) -> Column:
        return F.filter(
            runs, lambda run, i: (i == 0) | (F.get(runs, i - 1)["end"] < run["end"])
        )

    def meets_min_length(run: Column) -> Column:
        char_count = F.length(
            F.array_join(_slice_lines(lines, run["start"], run["end"]), "")
        )
        return (run["end"] - run["start"] >= min_lines) & (char_count >= min_chars)

    non_blank_runs = F.filter(
        repeats, lambda run: F.get(lines, run["start"]).rlike(r"\S")
    )
    return F.filter(_evaluate_once(non_blank_runs, drop_nested_runs), meets_min_length)


def _remove_runs(lines: Column, runs: Column) -> Column:
    starts = F.array_prepend(runs["end"], 0)
    ends = F.array_append(runs["start"], F.size(lines))
    retained_lines = F.flatten(
        F.zip_with(starts, ends, lambda start, end: _slice_lines(lines, start, end))
    )
    return F.struct(
        retained_lines.alias("kept"), F.size(lines).alias("count"), runs.alias("runs")
    )


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per array element."""
    return F.transform(F.array(value), func)[0]
