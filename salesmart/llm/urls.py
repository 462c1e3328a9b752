"""Allow or block URLs by host and path rules, using a sort-merge range join in the DataFrame API.

With its labels reversed, a host is a prefix of all its subdomains: ``com.example.`` is a prefix of
``com.example.www.``. The keys with a given prefix form one interval of the sorted keys, and any two
such intervals are either nested or disjoint. Rules and URLs are therefore sorted together, and a
sweep maintains the stack of open intervals. One sweep finds the rule hosts that match a URL, and a
second finds the matching paths for each host. Neither side is broadcast or collected, so the rule
table can be as large as the URL table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import ascii_lower, sanitize_text
from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import OrderedGroups, as_of_join
from salesmart.operators.rows import union_all
from salesmart.workspace import run_concurrently, materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_URL_KEY = ["host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add or replace each row's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first "://" up to "/", "?" or "#" and is ASCII-lowercased. The path
    follows it up to "?" or "#". Both are empty if the URL is null or has no "://", and neither is
    truncated. Duplicate rows are preserved, and empty input produces an empty result.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain by path prefix; a null path matches every path. The longest rule takes precedence,
    with ties broken by the longer host and then in favour of blocking. Rules without a host or a
    valid verdict are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    All columns of ``pages`` may be shuffled once, so drop page bodies that are not needed.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )

    rules = _canonicalise_rules(rules)
    site = F.col("site")
    prefixes = {
        "hosts": rules.select(site.alias("prefix"), site.alias("item")).distinct(),
        "paths": rules.select(_path_key().alias("prefix"), "item"),
    }
    stacks = run_concurrently(
        pages.sparkSession,
        lambda name: _build_interval_stacks(prefixes[name]),
        prefixes,
    )

    host_matches = _sweep_join(
        pages.select(_URL_KEY).distinct(), _host_key(), stacks["hosts"]
    )
    url_sites = host_matches.select(*_URL_KEY, F.explode("stack").alias("site"))
    path_matches = _sweep_join(url_sites, _path_key(), stacks["paths"])
    best = path_matches.groupBy(_URL_KEY).agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )
    joined = skew_join(
        pages, best.select(*_URL_KEY, "best.rule", "best.verdict"), _URL_KEY, "left"
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path; a greater ``item`` means higher precedence."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    keys = ascii_lower(sanitize_text("host")).alias("host"), sanitize_text(
        "path"
    ).alias("path")
    deduped = valid_rules.groupBy(*keys).agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    )
    rule = F.concat(*_URL_KEY)
    item = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    return deduped.select(_host_key().alias("site"), "path", item.alias("item"))


def _host_key() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    return F.concat("site", F.lit("#"), "path")


def _build_interval_stacks(prefixes: DataFrame) -> DataFrame:
    """Build the ``stack`` of open intervals' items, outermost first, after each boundary ``key``.

    An interval start pushes and an end pops, so a running sum gives the stack depth, and each level
    up to that depth holds the item last pushed to it. The byte 0xFF never occurs in UTF-8 text, so
    it serves as the end-of-interval sentinel.
    """
    start = F.col("prefix").cast("binary")
    push = F.struct(start.alias("key"), F.lit(1).alias("step"))
    pop = F.struct(
        F.concat(start, F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step")
    )
    events = prefixes.select(F.inline(F.array(push, pop)), "item")
    running_sums = (
        OrderedGroups.of(events, [], "key").with_totals(steps=F.col("step")).rows
    )
    events = materialize(
        running_sums.withColumn("level", F.col("steps.before") + F.col("step"))
    )

    pushes = events.filter(F.col("step") > 0)
    slots = events.select(
        "key", F.explode(F.sequence(F.lit(0), "level")).alias("level")
    )
    filled = as_of_join(slots, pushes, "level", "key", "item")
    entries = F.collect_list(F.when(F.col("level") > 0, F.struct("level", "item")))
    return materialize(
        filled.groupBy("key").agg(F.sort_array(entries)["item"].alias("stack"))
    )


def _sweep_join(df: DataFrame, join_key: Column, stacks: DataFrame) -> DataFrame:
    """Inner range join distinct rows to the ``stack`` of intervals that contain ``join_key``.

    Sorting on all columns spreads the rows of a hot key across tasks.
    """
    keyed = df.withColumns({"key": join_key.cast("binary"), "is_row": F.lit(True)})
    merged = union_all([keyed, stacks.withColumn("is_row", F.lit(False))])
    ordered = OrderedGroups.of(merged, [], ["key", "is_row", *df.columns])
    filled = ordered.with_previous("stack", F.col("stack")).rows
    return filled.filter(F.col("is_row") & (F.size("stack") > 0)).select(
        *df.columns, "stack"
    )
