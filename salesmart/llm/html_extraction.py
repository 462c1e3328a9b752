"""Extract the main text of web pages by classifying their blocks with a decision tree.

Uses the shallow features of Kohlschütter, Fankhauser and Nejdl ("Boilerplate detection
using shallow text features", 2010): the word count and link density of a block and its two
neighbours. These alone cannot distinguish a user comment or an advert from a paragraph, so the tree
also uses features derived from the tags and attributes of the enclosing elements.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import ComputedColumns, with_computed_columns
from salesmart.llm.columns import sanitize_text, get_unused_column_name
from salesmart.llm.decision_tree import Tree, predict_tree, grow_tree
from salesmart.llm.html_blocks import BLOCK_TYPE, blocks_of
from salesmart.llm.html_roles import HEADINGS, NO_MARK

_PROSE_TAGS = ("p", "blockquote", "pre", "li", "dd")


def train_extractor(
    labelled_df: DataFrame, *, max_blocks: int = 20_000, max_depth: int = 8
) -> Tree:
    """Train a decision tree on pages with ``html`` and their expected ``main_text``.

    A block is labelled as content if it equals a line of the main text. At most ``max_blocks``
    blocks are sampled by hash and collected to the driver for training. With no training blocks,
    the tree keeps every block.
    """
    pages_df = _with_parsed_page(
        labelled_df.select("html", "main_text"), "html", "page"
    )
    pages_df = pages_df.withColumn("wanted", F.split(sanitize_text("main_text"), "\n"))

    def build_training_row(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _build_block_features(F.col("page"), index).items()
        )
        label = F.array_contains("wanted", block["text"]).alias("label")
        return F.struct(F.xxhash64(block, index).alias("order"), label, *features)

    blocks_df = pages_df.select(
        F.inline(F.transform("page.blocks", build_training_row))
    )
    sample = (
        blocks_df.orderBy(blocks_df.columns).limit(max_blocks).drop("order").toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    labels = features.pop("label")
    return grow_tree(features, labels, max_depth)


def extract_main_text(
    pages_df: DataFrame, tree: Tree, *, html_col: str = "html"
) -> DataFrame:
    """Add or replace ``text`` (one line per block classified as content) and its length, ``n_chars``.

    Null, empty and boilerplate-only pages produce an empty string. Each row is parsed independently
    and in full, regardless of length or nesting depth, with no shuffle. Empty input produces an
    empty result.
    """
    page_col = get_unused_column_name(pages_df, "page")
    page = F.col(page_col)
    content_blocks = F.filter(
        page["blocks"],
        lambda _, index: predict_tree(tree, _build_block_features(page, index)),
    )
    text_df = _with_parsed_page(pages_df, html_col, page_col).withColumn(
        "text", F.array_join(content_blocks["text"], "\n")
    )
    return text_df.withColumn("n_chars", F.length("text").cast("bigint")).drop(page_col)


def _with_parsed_page(pages_df: DataFrame, html_col: str, output_col: str) -> DataFrame:
    """Add a struct of each page's ``blocks`` and the highest ``mark`` among its content candidates."""

    def parse_batch(html_batch: pa.Array) -> ComputedColumns:
        parsed_pages = []
        for blocks in map(blocks_of, html_batch.to_pylist()):
            candidates = (
                block
                for block in blocks
                if not block.furniture and block.link_density < 0.5
            )
            parsed_pages.append(
                (blocks, max((block.mark for block in candidates), default=NO_MARK))
            )
        return {output_col: parsed_pages}

    schema = f"{output_col} struct<blocks: array<{BLOCK_TYPE}>, mark: int>"
    return with_computed_columns(pages_df, sanitize_text(html_col), schema, parse_batch)


def _build_block_features(page: Column, index: Column) -> dict[str, Column]:
    block = F.get(page["blocks"], index)
    features = {
        "furniture": block["furniture"],
        "outranked": block["mark"] < page["mark"],
        "mark": block["mark"],
        "is_heading": block["tag"].isin(*HEADINGS),
        "is_prose": block["tag"].isin(*_PROSE_TAGS),
    }
    for prefix, offset in (("own", 0), ("previous", -1), ("next", 1)):
        for metric in ("words", "link_density"):
            features[f"{prefix}_{metric}"] = F.get(page["blocks"], index + offset)[
                metric
            ]
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }
