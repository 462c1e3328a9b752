"""Tests for URL rule matching against a brute-force reference implementation."""

import random
import re

from salesmart.llm.queries import url_verdicts
from salesmart.llm.urls import apply_url_rules
from tests.llm.support import (
    assert_query_matches_sql,
    ascii_lower,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, make_df

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_url_verdict(url, rules, default):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in (
            (ascii_lower(h), p or "", v) for h, p, v in rules if h
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        if verdict in ("allow", "block")
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_query_matches_sql(spark, small_tables):
    assert_query_matches_sql(url_verdicts, spark, small_tables)


def test_nested_rules_and_edge_cases_match_reference(spark, nothing_is_small):
    rng = random.Random(7)

    def random_host():
        return ".".join(rng.choices(["a", "A", "ab", "a-b", "é"], k=rng.randint(1, 3)))

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, 4)))

    rules = [
        (random_host(), random_path() + "/", rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [
        ("b", None, "allow"),
        ("b", "", "block"),
        ("c", "/", "maybe"),
        (None, "/", "block"),
    ]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(600)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://b",
        "x://c/",
        "x://É/",
        "x://a./",
        "x://a?y://ab/x",
    ]
    urls += ["x://\nb\n/\n", "x://" + "a." * 50_000 + "a" + "/x" * 50_000]
    rows = [*enumerate(urls), (None, urls[0]), *[(1, urls[1])] * 300]
    pages = with_conflicting_columns(
        make_df(spark, PAGES, rows), "host", "rule", "best", "key", "stack"
    )

    actual_df = apply_url_rules(pages, make_df(spark, RULES, rules), default="block")
    expected = to_multiset(
        (page_id, *reference_url_verdict(url, rules, "block")) for page_id, url in rows
    )
    assert (
        to_multiset(actual_df, "page_id", "host", "path", "rule", "verdict") == expected
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_final_plan(actual_df))


def test_empty_tables(spark):
    actual_df = apply_url_rules(
        make_df(spark, PAGES, [(1, "http://a/b")]), make_df(spark, RULES)
    )
    assert actual_df.collect() == [(1, "http://a/b", "a", "/b", None, "allow")]
    assert apply_url_rules(
        make_df(spark, PAGES), make_df(spark, RULES, [("a", "/", "block")])
    ).isEmpty()
