"""The main text of web pages, found where most pages of the same host have it.

Each page scores its containers by the text in them and votes for the one that holds its article,
named by the tags and classes that lead there. Pages of one host come from few templates, so the path
with the most votes is right also for pages on which something else looks like the article. All pages
are then read again along the winning path of their host.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditline.llm.page_tree import CONTAINERS, HEADINGS, Page, path_of, read_page
from auditline.llm.url_filter import url_host
from auditline.session import materialize

ARTICLE_SHARE = 0.6
SALTS = 16


def article_container(page: Page) -> int:
    """The number of the container that looks most like a page's article.

    That is the innermost one with at least ``ARTICLE_SHARE`` of the text that is neither page
    furniture nor linked; then each one around it that adds headings only. 0 is the whole page.
    """
    elements = page.elements
    text, heading = [0] * len(elements), [0] * len(elements)
    for at, piece in page.pieces:
        if at >= 0 and not elements[at].furniture and not elements[at].linked:
            text[at] += len(piece.strip())
    for i in range(len(elements) - 1, 0, -1):
        if elements[i].tag in HEADINGS:
            text[i], heading[i] = 0, heading[i] + text[i]
        text[elements[i].parent] += text[i]
        heading[elements[i].parent] += heading[i]
    inside = lambda i: elements[i].tag in CONTAINERS and text[i] >= ARTICLE_SHARE * text[0] > 0
    best = max(filter(inside, range(1, len(elements))), default=0)
    around = elements[best].parent
    while around > 0 and elements[around].tag != "body" and text[around] == text[best]:
        if heading[around] > heading[best] and elements[around].tag in CONTAINERS:
            best = around
        around = elements[around].parent
    return best


def text_along(page: Page, path: str | None) -> str:
    """The blocks in all containers with this path, or in the page's own best one if it has none.

    Page furniture is left out. White space in a block becomes one space; an empty line parts blocks.
    """
    elements = page.elements
    chosen = [False] * len(elements)
    last = path.rsplit("/", 1)[-1].split(".", 1)[0] if path else None
    starts = {i for i, e in enumerate(elements) if e.tag == last and path_of(elements, i) == path}
    starts = starts or {article_container(page)}
    for i, element in enumerate(elements):
        chosen[i] = i in starts or i > 0 and chosen[element.parent]
    blocks, block = [], []
    for at, piece in [*page.pieces, (-1, "")]:
        if at < 0:
            if block:
                blocks.append(" ".join("".join(block).split()))
                block = []
        elif chosen[at] and not elements[at].furniture:
            block.append(unescape(piece))
    return "\n\n".join(filter(None, blocks))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and the ``path`` that most of its pages vote for; of equal ones, the first by name."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for html in batch.column("html"):
                page = read_page(html.as_py())
                paths.append(path_of(page.elements, article_container(page)))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select(url_host(F.col("url")).alias("host"), "html").mapInArrow(vote, "host STRING, path STRING")
    counts = votes.where("path != ''").groupBy("host", "path").agg(F.count("*").alias("n"))
    return counts.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article of each page's whole ``html``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments. Null and empty pages have an empty text; pages without a host in their
    ``url`` vote together. Repeated rows stay; a column of ``pages`` called ``text`` is replaced.
    """
    # Each host's path is there once per salt, so that the pages of a large host spread over tasks.
    paths = materialize(host_paths(pages), "host_paths")
    paths = paths.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, path in batches:
            yield pd.Series([text_along(read_page(h), p) for h, p in zip(html, path, strict=True)], dtype=object)

    placed = pages.withColumns({"_host": url_host(F.col("url")), "_salt": F.pmod(F.xxhash64("url", "html"), F.lit(SALTS)).cast("int")})
    return placed.join(paths, ["_host", "_salt"], "left").withColumn("text", text_of("html", "_path")).drop("_host", "_salt", "_path")
