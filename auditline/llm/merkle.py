"""Document fingerprints: a hash tree over paragraphs and sections.

The digest of a paragraph covers its text, that of a section its paragraphs, and the root all
sections. Equal roots mean equal texts; where roots differ, the branches that differ lead to the
edit. How alike two texts are is told by the paragraphs they have in common and by short hashes of
spans, which grow with their distance from the beginning: a long text has few more than a short
one, and an edit spoils about an eighth of the text before it at most. Everything is built-in expressions on
one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_BREAK = "\n\n"

# Span i covers the code points from SPAN_START on, SPAN_CHARS of them: 2 up to the 32nd, then an eighth of the
# power of two they follow. The last of the 224 spans ends where the longest possible string does.
ALL_SPANS = "sequence(0, 223)"
SPAN_START = "IF(i < 8, 2 * i, shiftleft(8 + i % 8, CAST(i DIV 8 AS INT)))"
SPAN_CHARS = "shiftleft(1, CAST(greatest(i DIV 8, 1) AS INT))"


def _joined_digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(F.transform(nodes, lambda node: node["digest"]), ""), 256)


def _paragraph(text: Column) -> Column:
    return F.struct(F.sha2(text, 256).alias("digest"), F.length(text).alias("n_chars"))


def _section(text: Column) -> Column:
    paragraphs = F.transform(F.split(text, "\n"), _paragraph)
    return F.struct(_joined_digest(paragraphs).alias("digest"), paragraphs.alias("paragraphs"))


def _spans(text: Column, n_chars: Column) -> Column:
    """Length and 16-bit hash of each span of a text."""
    places = F.expr(f"transform({ALL_SPANS}, i -> struct({SPAN_START} AS start, {SPAN_CHARS} AS chars))")
    span = lambda p: F.struct(
        F.least(p["chars"], n_chars - p["start"]).alias("chars"),
        F.hash(F.substring(text, p["start"] + 1, p["chars"])).bitwiseAND(0xFFFF).alias("hash"),
    )
    return F.transform(F.filter(places, lambda p: p["start"] < n_chars), span)


def hash_tree(text: Column) -> Column:
    """The ``sections`` of a text, each with its ``digest`` and ``paragraphs`` (``digest``, ``n_chars``), and its ``spans``.

    Sections are parted by empty lines, paragraphs by line breaks. A null text counts as empty,
    which is one section of one empty paragraph, without spans.
    """
    # as a lambda's variable, the text is made and measured once, not again for every span
    whole = F.array(F.coalesce(text, F.lit("")))
    measured = F.transform(whole, lambda t: F.struct(t.alias("text"), F.length(t).alias("n_chars")))
    tree = lambda t: F.struct(
        F.transform(F.split(t["text"], SECTION_BREAK), _section).alias("sections"), _spans(t["text"], t["n_chars"]).alias("spans")
    )
    return F.transform(measured, tree)[0]


def root(tree: Column) -> Column:
    """The root digest, equal for equal texts only."""
    return _joined_digest(tree["sections"])


def fingerprint(tree: Column) -> Column:
    """A tree as one string: the root, then ``/`` and 8 digits per section, ``.``, 8 digits, ``-`` and the
    length for each of its paragraphs, and at the end ``~`` and 4 digits per span."""
    paragraph = lambda p: F.concat(F.lit("."), F.substring(p["digest"], 1, 8), F.lit("-"), p["n_chars"].cast("string"))
    section = lambda s: F.concat(
        F.lit("/"), F.substring(s["digest"], 1, 8), F.array_join(F.transform(s["paragraphs"], paragraph), "")
    )
    digits = lambda span: F.lpad(F.hex(span["hash"]), 4, "0")
    return F.concat(
        root(tree), F.array_join(F.transform(tree["sections"], section), ""),
        F.lit("~"), F.array_join(F.transform(tree["spans"], digits), ""),
    )


def blocks(tree: Column) -> Column:
    """What likeness is measured on: the distinct ``paragraphs`` of a tree and its ``spans``."""
    short = lambda p: F.struct(F.substring(p["digest"], 1, 8).alias("digest"), p["n_chars"].alias("chars"))
    paragraphs = F.flatten(F.transform(tree["sections"], lambda s: F.transform(s["paragraphs"], short)))
    return F.struct(F.array_distinct(paragraphs).alias("paragraphs"), tree["spans"].alias("spans"))


def likeness(left: Column, right: Column) -> Column:
    """Which share of two texts is the same, from 0 to 1; 1 for two empty texts.

    Characters count as shared if they lie in a paragraph that both texts have, or in a span that is equal in
    both; the kind that finds more decides.
    """
    chars = lambda parts: F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total + part["chars"])
    share = lambda same, part: F.try_divide(2.0 * chars(same), chars(left[part]) + chars(right[part]))
    equal_spans = F.filter(F.zip_with(left["spans"], right["spans"], lambda a, b: F.when(a == b, a)), lambda a: a.isNotNull())
    common = F.array_intersect(left["paragraphs"], right["paragraphs"])
    return F.coalesce(F.greatest(share(common, "paragraphs"), share(equal_spans, "spans")), F.lit(1.0))


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Where two trees differ: an array of ``section`` and ``paragraph`` numbers from 0.

    Sections with equal digests are passed over without looking at their paragraphs. Sections and
    paragraphs are compared by their place; those that only one of the trees has count as changed.
    """
    empty = F.array().cast("array<struct<digest:string,n_chars:int>>")
    # the shorter side is filled up with nulls
    pairs = lambda old, new: F.zip_with(old, new, lambda a, b: F.struct(a.alias("old"), b.alias("new")))
    differs = lambda pair: ~F.coalesce(pair["old"]["digest"] == pair["new"]["digest"], F.lit(False))

    def branch(sections: Column, at: Column) -> Column:
        paragraphs = pairs(*(F.coalesce(sections[side]["paragraphs"], empty) for side in ("old", "new")))
        paragraph = lambda p, i: F.when(differs(p), F.struct(at.alias("section"), i.alias("paragraph")))
        return F.when(differs(sections), F.filter(F.transform(paragraphs, paragraph), lambda x: x.isNotNull()))

    return F.flatten(F.filter(F.transform(pairs(left["sections"], right["sections"]), branch), lambda x: x.isNotNull()))
