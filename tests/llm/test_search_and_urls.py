"""Vector search, URL verdicts, components and fingerprints against plain Python."""

import math
import random

from pyspark.sql import functions as F

from auditline.llm import merkle, topk_search
from auditline.llm.components import connected_components
from auditline.llm.topk_search import scaled_vectors, top_k
from auditline.llm.url_filter import Rule, absolute_url, judge_urls, page_links


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 7)
    monkeypatch.setattr(topk_search, "TILE_QUERIES", 3)
    rng = random.Random(7)
    vectors = {i: [rng.choice([-0.5, 0.25, 0.1]) for _ in range(3)] for i in range(150)}
    odd = [(200, None), (201, [0.1, None, 0.2]), (202, [math.nan, 0.0, 0.0]), (203, [math.inf, 0.0, 0.0]), (204, []), (None, [0.1] * 3)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id BIGINT, embedding ARRAY<DOUBLE>").withColumn("tile", F.lit("x"))
    scaled = scaled_vectors(table)
    found = {}
    for r in top_k(scaled.where("vec_id % 10 = 0"), scaled, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    for q in range(0, 150, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert found.pop(q) == [(n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert not found
    one = scaled.where("vec_id = 0")
    assert top_k(one, one).count() == 0 and top_k(one.limit(0), scaled).count() == 0


def test_components_equal_brute_force(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1100)]
    edges += [(5, None), (7, 7), edges[0]] + [(2000, i) for i in range(2001, 2200)]
    parent = {n: n for edge in edges if None not in edge and edge[0] != edge[1] for n in edge}
    for a, b in edges:
        if a in parent and b in parent:
            low, high = sorted((parent[a], parent[b]))
            parent = {n: low if p == high else p for n, p in parent.items()}
    rows = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()
    assert len(rows) == len(parent) and {r.node: r.component for r in rows} == parent
    assert connected_components(spark.createDataFrame([], "a STRING, b STRING")).count() == 0


def test_verdicts_follow_links_but_not_past_allow_rules(spark):
    rules = [Rule("block", "bad.com", "/"), Rule("allow", "com", "/fine/"), Rule("block", "com", "/fine/not")]
    canonical = '<link href="https://bad.com/x" rel="canonical">'
    refresh = '<meta http-equiv="refresh" content="0; url=https://a.net/1">'
    pages = [
        (1, "http://WWW.Bad.com/x?q=1", ""), (2, "https://a.net/1", canonical), (3, "https://b.net/2", refresh),
        (4, "https://c.com/fine/3", canonical), (5, "https://c.com/fine/not/3", None), (6, "https://free.net/", ""),
        (7, None, canonical), (8, "no address", ""), (9, "http://a.net/1/?utm_source=x#top", ""), (6, "https://free.net/", ""),
        (10, "https://notbad.com/x", None), (11, "https://bad.com", None),
    ]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id INT, url STRING, html STRING, rule STRING")
    rows = {r.page_id: r for r in judge_urls(table, page_links(table), rules).collect()}
    assert [rows[i].verdict for i in range(1, 12)] == [
        "block", "block", "block", "allow", "block", "allow", "allow", "allow", "block", "allow", "allow"
    ]
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("www.bad.com", "/x", "bad.com/")
    assert (rows[5].rule, rows[7].host, rows[8].path, rows[2].rule) == ("com/fine/not", "", "", None)


def test_relative_links_are_resolved(spark):
    page = "http://a.net/x/y?q=1#top"
    targets = {
        "/es/page": "http://a.net/es/page", "z?r=2": "http://a.net/x/z?r=2", "../es/./z": "http://a.net/es/z", "..": "http://a.net/",
        "//b.net/1": "http://b.net/1", "?r=2": "http://a.net/x/y?r=2", "https://c.net/../1": "https://c.net/../1",
    }
    pages = [(page, f'<link rel="canonical" href="{t}">') for t in targets]
    pages += [("http://d.net", '<meta http-equiv="refresh" content="0; url=es/1">'), (page, '<link rel="canonical" href="mailto:a">')]
    links = page_links(spark.createDataFrame(pages, "url STRING, html STRING")).collect()
    assert {r.b for r in links} == {*targets.values(), "http://d.net/es/1", "https://a.net/x/y?q=1", "https://d.net"}
    blocked = spark.createDataFrame([(page, pages[0][1])], "url STRING, html STRING")
    assert judge_urls(blocked, page_links(blocked), [Rule("block", "a.net", "/es/")]).first().verdict == "block"


def test_a_missing_link_is_not_resolved(spark):
    links = spark.createDataFrame([(None,), ("",), ("https://a.net/1",)], "link STRING")
    unread = F.raise_error(F.lit("the page's address was read")).cast("string")
    assert [r[0] for r in links.select(absolute_url(F.col("link"), unread)).collect()] == [None, None, "https://a.net/1"]


def test_pages_are_searched_once_for_each_kind_of_link(spark):
    links = page_links(spark.createDataFrame([("http://a.net", "")], "url STRING, html STRING"))
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(html") == 2 and plan.count("lower(html") == 2


def test_odd_pages_give_the_usual_links(spark):
    canonical = '<link rel="canonical" href="/1">'
    pages = [
        ("http://a.net/x/", None), ("http://a.net/x/", None), ("http://b.net/x", ""), (None, canonical), ("", canonical),
        ("no address", canonical), ("https://c.net/x", canonical), ("https://c.net/x", canonical), ("https://d.net/x", "canonical"),
        ("https://e.net/x", '<link rel="canonical" href="">'), ("https://f.net/1", canonical),
    ]
    links = page_links(spark.createDataFrame(pages, "url STRING, html STRING")).collect()
    assert sorted(map(tuple, links)) == [
        ("http://a.net/x/", "https://a.net/x"), ("http://b.net/x", "https://b.net/x"), ("https://c.net/x", "https://c.net/1")
    ]


def test_fingerprints_locate_edits(spark):
    old = "First one.\nSecond one.\n\nThird, in a section of its own, and rather long as paragraphs go."
    new = old.replace("Second", "Other").replace("go.", "go!")
    rows = [(old, old), (old, new), (None, ""), (old, "Nothing shared"), ("a\nb", "a\n\nb")]
    trees = spark.createDataFrame(rows, "a STRING, b STRING").select(
        merkle.hash_tree(F.col("a")).alias("a"), merkle.hash_tree(F.col("b")).alias("b")
    )
    found = trees.select(
        (merkle.fingerprint(F.col("a")) == merkle.fingerprint(F.col("b"))).alias("equal"),
        merkle.likeness(merkle.blocks(F.col("a")), merkle.blocks(F.col("b"))).alias("near"),
        merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("changed"),
    ).collect()
    assert [r.equal for r in found] == [True, False, True, False, False]
    assert found[0].near == 1 and 0 < found[1].near < 1 and found[2].near == 1 and found[3].near == 0
    assert [tuple(c) for c in found[1].changed] == [(0, 1), (1, 0)] and found[0].changed == []


def test_removed_ends_count_as_changed(spark):
    rows = [("a\nb\n\nc\nd", "a\nb\n\nc"), ("a\n\nb\nc", "a"), ("a", "a\n\nb\nc"), ("a\nb", "a\nb")]
    trees = [merkle.hash_tree(F.col(side)) for side in "ab"]
    found = spark.createDataFrame(rows, "a STRING, b STRING").select(merkle.changed_paragraphs(*trees).alias("changed")).collect()
    assert [[tuple(c) for c in r.changed] for r in found] == [[(1, 1)], [(1, 0), (1, 1)], [(1, 0), (1, 1)], []]
