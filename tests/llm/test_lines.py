"""Tests for suffix array construction and deduplication of repeated runs of lines."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from salesmart.llm.lines import remove_repeated_lines
from salesmart.llm.queries import deduplicated_lines
from salesmart.llm.suffixes import find_longest_previous_matches, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, make_df


def reference_deduplicate_lines(texts, min_chars=25, min_lines=1):
    """Deduplicate runs of lines in input order, checking every earlier occurrence of each line."""
    occurrences, results = defaultdict(list), []
    for text in texts:
        lines, removed_offsets = text.split("\n") if text else [], set()
        for offset, line in enumerate(lines):
            runs = (
                commonprefix([lines[offset:], prev_lines[start:]])
                for prev_lines, start in occurrences[line]
            )
            run = max(runs, key=len, default=[])
            if (
                line.strip()
                and len(run) >= min_lines
                and sum(map(len, run)) >= min_chars
            ):
                removed_offsets.update(range(offset, offset + len(run)))
            occurrences[line].append((lines, offset))
        deduped_text = "\n".join(
            line for offset, line in enumerate(lines) if offset not in removed_offsets
        )
        results.append((text and deduped_text, len(lines), len(removed_offsets)))
    return results


@pytest.fixture(scope="module")
def suffixes():
    """Map each (doc, offset) to its suffix, covering gapped, periodic and duplicate sequences."""
    rng = random.Random(2)
    alphabet = [0, 0, 0, 1, 1, 7, None]
    sequences = [rng.choices(alphabet, k=rng.randint(1, 25)) for _ in range(30)]
    sequences += [[0] * 21, [0, 1] * 9 + [7], [0] * 13 + [7], *sequences[:4]]
    return {
        (doc_id, offset): sequence[offset : [*sequence, None].index(None, offset)]
        for doc_id, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
        if symbol is not None
    }


@pytest.fixture(scope="module")
def symbols(spark, suffixes):
    rows = [(*position, suffix[0]) for position, suffix in suffixes.items()]
    return make_df(spark, "doc bigint, offset int, symbol bigint", rows)


def test_suffix_array_is_sorted_with_correct_lcp(suffixes, symbols):
    rows = sorted(build_suffix_array(symbols).collect())
    ordered = [suffixes[row.doc, row.offset] for row in rows]
    assert [row.place for row in rows] == list(range(len(suffixes)))
    assert ordered == sorted(suffixes.values())
    expected_lcp = [
        len(commonprefix(pair)) for pair in zip([[], *ordered], ordered, strict=False)
    ]
    assert [row.lcp for row in rows] == expected_lcp


def test_finds_longest_previous_matches_across_blocks(suffixes, symbols):
    expected = []
    for position, suffix in suffixes.items():
        prev_suffixes = (other for start, other in suffixes.items() if start < position)
        if length := max(
            (len(commonprefix([suffix, other])) for other in prev_suffixes), default=0
        ):
            expected.append((*position, length))
    assert to_multiset(find_longest_previous_matches(symbols, block=5)) == to_multiset(
        expected
    )


def test_query_matches_brute_force(spark, small_tables):
    ids, texts = zip(
        *sorted(read_rows(small_tables, "documents", "doc_id", "text")), strict=True
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(ids, reference_deduplicate_lines(texts), strict=True)
    ]
    assert to_multiset(
        deduplicated_lines(spark, small_tables).drop("removed_runs")
    ) == to_multiset(expected)


def test_handles_edge_cases(spark):
    rng = random.Random(4)
    passage = prose(rng, 60)
    long_line = prose(rng, 100_000)
    many_lines = "\n".join(f"line {number}" for number in range(30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        f"Yes.\n{passage}\nNo.\n{long_line}",
        f"{many_lines}\n\n{passage}\nNo.\n\nThe end",
        "Yes.\nSomething else entirely.\nNo.",
        long_line,
    ]
    rows = list(enumerate(texts))
    conflicting_cols = [
        "doc",
        "offset",
        "lines",
        "_lines",
        "_document",
        "_repeats",
        "n_lines",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[10], (None, passage)]), *conflicting_cols
    )
    deduped_df = remove_repeated_lines(docs_df)

    expected = [
        (doc_id, *row) for doc_id, row in enumerate(reference_deduplicate_lines(texts))
    ]
    actual = deduped_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "_lines"
    ).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        [*expected, expected[10], (None, "", 1, 1)]
    )
    assert [row[3] for row in expected[10:]] == [0, 2, 0, 1]
    assert {row["_lines"] for row in actual} == {"_lines"}


def test_keeps_runs_below_min_lines_and_handles_duplicate_ids(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "a\nb\nx\nb\nc\nd"), (2, "y\na\nb\nc")]
    deduped_df = remove_repeated_lines(documents(spark, rows), min_chars=0, min_lines=3)
    actual = [(row.text, *map(tuple, row.removed_runs)) for row in deduped_df.collect()]
    assert to_multiset(actual) == to_multiset(
        [("a\nb\nc\nd",), ("a\nb\nx", (3, 6)), ("y", (1, 4))]
    )


def test_downstream_filter_does_not_reevaluate_split(spark):
    deduped_df = remove_repeated_lines(
        documents(spark, [(1, "a"), (2, "a")]), min_chars=1
    )
    assert (
        get_final_plan(deduped_df.filter("text != '' or n_removed_lines = 0")).count(
            "split("
        )
        == 1
    )


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
