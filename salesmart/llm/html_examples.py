"""Synthetic pages labelled with their main text, used as the extractor's default training set.

Every article template is combined with every layout. The extractor only uses the structure of the
text, so a placeholder such as ``{12}`` expands to twelve filler words.
"""

from __future__ import annotations

import re
from itertools import count, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.html_blocks import blocks_of

_ARTICLE_TEMPLATES = (
    "<h1>{7}</h1><p>{60}.<p>{45}.<p>{3}.<p>{80}.",
    "<h1>{3}</h1><p>{1}.<p>{2}.<p>{9}.<p>{1}",
    "<h1>{10}</h1><p>{25} <a>{2}</a> {12}.<h2>{3}</h2><p>{150}.<h2>{1}</h2><p>{18}.<p>{6}.",
    "<h1>{5}</h1><p>{30}:<ul><li>{4}<li>{2}<li>{9}.</ul><blockquote>{14}.</blockquote><p>{22}.",
    "<h1>{12}</h1><p>{400}",
    "<h1>{1}</h1><p>{4} <a>{5}</a>.<p>{35}.<pre>{8}</pre><p><a>{3}</a> {40}.<p>{12}.",
    "<h2>{6}</h2><div>{50}.</div><div>{4}.</div><div>{21}.<br><br>{2}.<br><br>{33}.</div>",
    """<h1>{4}</h1><p>{28}.<figure><figcaption>{5}</figcaption></figure><p>{16}:
    <table><tr><th>{1}<th>{2}<tr><td>{1}<td>{3}</table><p>{42}.""",
)
_MENU = "<ul><li><a>{1}</a><li><a>{2}</a><li><a>{1}</a></ul>"
_TEASERS = "<ul><li><a>{8}</a><li><a>{11}</a> {2}</ul>"
_LINK_BAR = "<a>{1}</a> | <a>{2}</a> | <a>{1}</a>"
_LAYOUT_TEMPLATES = (
    f"""<header><h1>{{2}}</h1><p>{{6}}.</header><nav>{_MENU}</nav><div class=ad>{{14}}.</div>
    <article>@</article><aside><h3>{{2}}</h3><p>{{45}}.</aside><footer>{{20}}.</footer>""",
    f"""<div class=cookie-notice><p>{{32}}.</div><main><div>{_LINK_BAR}</div>
    <article>@<div>{_LINK_BAR}</div></article><section id=comments><h2>{{2}}</h2>
    <article><p>{{3}}<p>{{55}}.</article><form><p>{{12}}.</form></section></main>""",
    f"""<div><p>{{28}}.</div><div>{_MENU}</div><div>{{9}}.</div><article>@
    <div class=promo><p>{{24}}.</div>{_TEASERS}</article>
    <div><h3>{{2}}</h3><p>{{38}}.<p>{{7}}.</div>""",
    f"""<div id=header>{{4}}{_MENU}</div><div id=content><div class=post>@</div><p>{{5}}
    <div class=comment><p>{{70}}.</div></div>
    <div id=sidebar><p>{{26}}.{_TEASERS}</div><p>{{11}}.""",
    f"""<div>{{16}}.</div>{_MENU}<main>@<div class=share>{{3}}</div></main>
    <div><h4>{{2}}</h4>{_TEASERS}<p>{{30}}.</div>""",
    f"""<div>{{2}}</div>{_MENU}<div>@</div><div>{_LINK_BAR}</div><h3>{{2}}</h3>{_TEASERS}
    <div>{{8}}</div><div>{_LINK_BAR}</div>""",
    f"""<table><tr><td>{{3}}<td>{_LINK_BAR}<tr><td>{_MENU}<td>@<td>{_TEASERS}
    <tr><td>{{6}} <a>{{2}}</a></table><center>{{7}}.</center>""",
    "<nav>{2}</nav>@<footer><p>{40}.</footer>",
    "@",
)


def build_example_pages(spark: SparkSession) -> DataFrame:
    """Return a DataFrame of each page's ``html`` and expected ``main_text``, one block per line."""
    pages = []
    for layout, article in product(_LAYOUT_TEMPLATES, _ARTICLE_TEMPLATES):
        prefix, body, suffix = _render_template(
            layout.replace("@", f"@{article}</p>@")
        ).split("@")
        main_text = "\n".join(block.text for block in blocks_of(body))
        pages.append({"html": prefix + body + suffix, "main_text": main_text})
    return spark.createDataFrame(pa.Table.from_pylist(pages))


def _render_template(template: str) -> str:
    word_ids = count()

    def expand_placeholder(match: re.Match) -> str:
        return " ".join(f"word{next(word_ids)}" for _ in range(int(match[1])))

    return re.sub(r"\{(\d+)\}", expand_placeholder, template)
