"""Classify HTML elements as content or boilerplate from their tags and attribute keywords."""

from __future__ import annotations

import re
from enum import Enum, auto
from itertools import takewhile

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
NO_MARK, AREA, ARTICLE = range(3)

# Tags and class, id or role keywords that indicate each kind of boilerplate.
_PERIPHERAL_TAGS = frozenset("aside dialog footer menu nav".split())
_PERIPHERAL_WORDS = frozenset(
    """comment commentlist comments complementary recommended related replies reply respond
    responses teaser trending""".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
_FRAME_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies copyright footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination paywall popup
    share sharing signup social subscribe toolbar topbar""".split()
)
_BOX_WORDS = frozenset("form sidebar widget".split())
_BOILERPLATE_WORDS = _PERIPHERAL_WORDS | _FRAME_WORDS | _BOX_WORDS
# Tags and keywords that indicate the article and its surrounding content area.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_AREA_WORDS = frozenset("content main".split())
# Modifiers showing that a name describes an element's contents, taxonomy or state, not its role.
_PRESENCE_WORDS = frozenset("has no with without".split())
_TAXONOMY_WORDS = frozenset("author category tag topic".split())
_STATE_WORDS = frozenset("closed disabled enabled open".split())

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)


class Role(Enum):
    """How an element affects the classification of the text inside it.

    Text in a ``SIDE`` element is always boilerplate. Text in a ``FRAME`` is boilerplate unless it
    is in a nested article or main element. The same applies to a ``BOX``, except that one containing
    the headline is treated as a page wrapper. ``UNSEEN`` text is excluded from all blocks.
    """

    PLAIN = auto()
    SIDE = auto()
    FRAME = auto()
    BOX = auto()
    UNSEEN = auto()


def classify_element(
    tag: str, attributes: str, is_block: bool, in_article: bool
) -> tuple[Role, int]:
    """Return an element's role and its mark, which ranks how strongly it indicates article content.

    When ``in_article`` is true, a header is treated as part of the article rather than boilerplate.
    """
    parsed_attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in parsed_attrs or _HIDDEN_STYLE_PATTERN.search(
        parsed_attrs.get("style", "")
    ):
        return Role.UNSEEN, NO_MARK
    # Ignore a heading's id, which is just a slug of its text.
    keyword_attrs = ("class", "role", "itemprop") + (() if tag in HEADINGS else ("id",))
    keywords = (
        _extract_name_keywords(
            " ".join(parsed_attrs.get(name, "") for name in keyword_attrs)
        )
        if parsed_attrs
        else set()
    )
    if not is_block:
        is_custom_boilerplate = (
            "-" in tag and _extract_name_keywords(tag) & _BOILERPLATE_WORDS
        )
        is_advert = tag not in ("a", "body", "html") and keywords & _ADVERT_WORDS
        return (
            Role.UNSEEN if is_custom_boilerplate or is_advert else Role.PLAIN
        ), NO_MARK

    keywords.add(tag)
    if in_article:
        keywords.discard("header")
    mark = (
        ARTICLE
        if keywords & _ARTICLE_WORDS
        else AREA if keywords & _CONTENT_AREA_WORDS else NO_MARK
    )
    if tag in _PERIPHERAL_TAGS or keywords & _PERIPHERAL_WORDS:
        return Role.SIDE, mark
    if keywords & _FRAME_WORDS:
        return Role.FRAME, mark
    return Role.BOX if keywords & _BOX_WORDS else Role.PLAIN, mark


def _extract_name_keywords(names: str) -> set[str]:
    """Extract keywords from names like "userComments", skipping "has-comments" or "tag-social"."""
    keywords: set[str] = set()
    for name in names.split():
        words = [word.lower() for word in _WORD_PATTERN.findall(name)]
        if words and words[0] not in _TAXONOMY_WORDS and words[-1] not in _STATE_WORDS:
            keywords.update(takewhile(lambda word: word not in _PRESENCE_WORDS, words))
    return keywords
