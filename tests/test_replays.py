"""Graphs over time and rerun plans against step-by-step replays in plain Python."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from auditline.operators.graph import acknowledged_graph, edge_history, strong_groups
from auditline.operators.lineage import lineage_edges
from auditline.operators.plans import plan_facts, run_events
from auditline.operators.reruns import rerun_order, source_freshness
from auditline.plans import graph_jobs
from auditline.plans.lineage_jobs import refresh_replace
from auditline.sources.tables import read_table

EDGES = "downstream_urn STRING, upstream_urn STRING"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    log = read_table(spark, folder, "plan_log")
    facts = plan_facts(log).collect()
    edges = {}
    for r in lineage_edges(plan_facts(log)).collect():
        edges.setdefault(r.msg_id, []).append((r.downstream_urn, r.upstream_urn))
    return folder, sorted(facts, key=lambda f: f.msg_id), edges, run_events(log).collect()


def stored(spark, folder):
    return {tuple(r) for r in read_table(spark, folder, "edge_store").collect()}


def test_acknowledged_graph_equals_replay(spark, tables):
    folder, _, edges, _ = tables
    start = stored(spark, folder)
    held, last = set(start), dict.fromkeys(start)
    receipts = {(r.sent_at, r.msg_id, r.step) for r in read_table(spark, folder, "delivery_log").where("status_code = 200 AND step < 2").collect()}
    for _, msg_id, step in sorted(receipts):
        for edge in edges.get(msg_id, []):
            (held.add if step else held.discard)(edge)
            last[edge] = msg_id
    got = graph_jobs.find_acknowledged_graph(spark, folder).collect()
    assert {tuple(r) for r in got} == {(*e, e in held, m) for e, m in last.items()} and len(got) == len(last)


def test_repair_requests_lead_to_the_due_graph(spark, tables):
    folder, *_ = tables
    held = {(r.downstream_urn, r.upstream_urn) for r in graph_jobs.find_acknowledged_graph(spark, folder).where("present").collect()}
    due = {tuple(r) for r in refresh_replace(spark, folder).collect()}
    requests = graph_jobs.build_repair_requests(spark, folder).collect()
    assert len({(r.entity_urn, r.step) for r in requests}) == len(requests) > 0
    wanted = {(d, s): sorted(u for e, u in edges if e == d) for s, edges in ((0, held - due), (1, due - held)) for d in {e for e, _ in edges}}
    quoted = lambda text: text.replace("\\", "\\\\").replace('"', '\\"')
    for r in requests:
        upstream = wanted.pop((r.entity_urn, r.step))
        text = ",".join(f'{{downstreamUrn: "{quoted(r.entity_urn)}",upstreamUrn :  "{quoted(u)}"}}' for u in upstream)
        lists = f"edgesToAdd : [{text}],edgesToRemove: []" if r.step else f"edgesToAdd : [],edgesToRemove: [{text}]"
        assert json.loads(r.body) == {"query": f"mutation updateLineage {{ updateLineage( input:{{ {lists}}})}}", "variables": {}}
        assert r.n_edges == len(upstream)
    assert not wanted


def test_tied_receipts_apply_by_message_then_step(spark):
    graph = spark.createDataFrame([("a", "x"), ("a", "x")], EDGES)
    edges = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (2, "a", "y"), (3, "a", "z")], f"msg_id BIGINT, {EDGES}")
    at = "timestamp'2025-01-01'"
    receipts = spark.sql(f"SELECT msg_id, step, {at} AS sent_at, code AS status_code FROM VALUES (2L,0,200),(2L,1,200),(1L,0,200),(2L,1,200),(3L,1,500),(3L,0,NULL) AS t(msg_id, step, code)")
    got = {tuple(r) for r in acknowledged_graph(graph, edges, receipts).collect()}
    assert got == {("a", "x", True, 2), ("a", "y", True, 2)}


def replayed_history(start, facts, edges):
    since, stretches = dict.fromkeys(start), []
    for plan in facts:
        if not plan.target or plan.reason not in (None, "unnamed_source"):
            continue
        own = edges.get(plan.msg_id, [])
        if plan.reason is None:
            for edge in [e for e in since if e[0] == plan.entity_urn and e not in own]:
                stretches.append((*edge, since.pop(edge), plan.msg_id))
        for edge in own:
            since.setdefault(edge, plan.msg_id)
    return sorted([*stretches, *((*e, m, None) for e, m in since.items())], key=str)


def test_edge_history_equals_replay(spark, tables):
    folder, facts, edges, _ = tables
    got = sorted((tuple(r) for r in graph_jobs.list_edge_history(spark, folder).collect()), key=str)
    assert got == replayed_history(stored(spark, folder), facts, edges)


def test_edge_history_of_one_busy_target(spark):
    """Clean and partial plans of a target in all orders, with edges that come and go."""
    import random
    from types import SimpleNamespace

    rng, facts, edges = random.Random(5), [], {}
    for m in range(400):
        target, reason = rng.choice("aab"), rng.choice([None, None, "unnamed_source", "missing_reads"])
        facts.append(SimpleNamespace(msg_id=m, target=target, entity_urn=target, reason=reason))
        edges[m] = [(target, u) for u in rng.sample("uvwxyz", rng.randrange(4))]
    start = {("a", "u"), ("b", "q"), ("c", "u")}
    frame = spark.createDataFrame([(f.msg_id, f.entity_urn, f.reason) for f in facts], "msg_id BIGINT, entity_urn STRING, reason STRING")
    rows = spark.createDataFrame([(m, *e) for m, own in edges.items() for e in own], f"msg_id BIGINT, {EDGES}")
    got = edge_history(spark.createDataFrame(sorted(start), EDGES), frame, rows).collect()
    assert sorted((tuple(r) for r in got), key=str) == replayed_history(start, facts, edges)


def successful_by_hand(facts, events):
    done, first = {e.plan_id for e in events if e.error is None}, {}
    for plan in facts:
        if plan.entity_urn and plan.plan_id:
            first.setdefault(plan.plan_id, plan)
    return [plan for plan in first.values() if plan.plan_id in done]


def writes_by_hand(facts, edges, events):
    last = {plan.entity_urn: plan.msg_id for plan in successful_by_hand(facts, events)}
    kept = {d: {u for _, u in edges.get(m, [])} - {d} for d, m in last.items()}
    return last, kept


def test_outdated_datasets_equal_plain_search(spark, tables):
    folder, facts, edges, events = tables
    last, kept = writes_by_hand(facts, edges, events)
    expected = {(d, u, last[d], last[u]) for d, up in kept.items() for u in up if last.get(u, 0) > last[d]}
    got = graph_jobs.find_outdated_datasets(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def order_by_hand(kept, outdated):
    """Stages from the definition: groups of datasets that reach each other, then longest ways."""
    def reach(start):
        seen, todo = set(), [start]
        while todo:
            for up in kept.get(todo.pop(), ()):
                if up not in seen:
                    seen.add(up)
                    todo.append(up)
        return seen

    above = {d: reach(d) for d in {*kept, *outdated, *(u for up in kept.values() for u in up)}}
    rerun = {d for d in above if d in outdated or above[d] & outdated}
    inside = {d: {u for u in kept.get(d, ()) if u in rerun} for d in rerun}
    group = {d: min({d, *(o for o in above[d] if d in above[o])}) for d in rerun}
    stages = {}

    def stage(g):
        if g not in stages:
            stages[g] = 1 + max((stage(group[u]) for d in rerun if group[d] == g for u in inside[d] if group[u] != g), default=0)
        return stages[g]

    return {(d, stage(group[d]), group[d]) for d in rerun}


def test_rerun_order_equals_definition(spark, tables):
    folder, facts, edges, events = tables
    last, kept = writes_by_hand(facts, edges, events)
    outdated = {d for d, up in kept.items() if any(last.get(u, 0) > last[d] for u in up)}
    got = graph_jobs.plan_reruns(spark, folder).collect()
    assert {tuple(r) for r in got} == order_by_hand(kept, outdated) and len(got) == len({r.entity_urn for r in got})


def test_rerun_order_with_cycles(spark):
    kept = {"b": {"a"}, "c": {"b", "d"}, "d": {"c"}, "e": {"d", "a"}, "f": {"e", "h"}, "g": {"f"}, "h": {"g"}, "x": {"y"}, "z": {"z1"}}
    frame = spark.createDataFrame([(d, u) for d, up in kept.items() for u in up], EDGES)
    roots = spark.createDataFrame([("b",), ("x",)], "urn STRING")
    got = {tuple(r) for r in rerun_order(frame, roots).collect()}
    assert got == order_by_hand(kept, {"b", "x"})
    assert {tuple(r) for r in strong_groups(frame).collect()} == {("c", "c"), ("d", "c"), ("f", "f"), ("g", "f"), ("h", "f")}
    assert rerun_order(frame, roots.where(F.lit(False))).count() == 0


def freshness_by_hand(writes, edges, source):
    """Replay the writes in order; each dataset holds the marks its last write took over."""
    held, last = {}, {}
    for msg_id, target in sorted(writes):
        marks = {msg_id} if source in edges.get(msg_id, ()) else set()
        held[target] = marks.union(*(held.get(u, ()) for u in edges.get(msg_id, ())))
        last[target] = msg_id
    return {(d, last[d], max(marks)) for d, marks in held.items() if marks}


def test_source_freshness_equals_replay(spark, tables):
    folder, facts, edges, events = tables
    writes = [(plan.msg_id, plan.entity_urn) for plan in successful_by_hand(facts, events)]
    upstream = {m: {u for _, u in own} for m, own in edges.items()}
    source = "urn:li:dataset:(urn:li:dataPlatform:hive,ods.company_info,PROD)"
    read_at = {r.msg_id: r.received_at for r in read_table(spark, folder, "plan_log").collect()}
    got = graph_jobs.report_source_freshness(spark, folder).collect()
    expected = freshness_by_hand(writes, upstream, source)
    assert {tuple(r) for r in got} == {(*e, read_at[e[2]]) for e in expected} and len(got) == len(expected) > 0


@pytest.mark.parametrize("seed", [1, 2])
def test_source_freshness_through_cycles_and_long_pasts(spark, seed):
    """Tables built from themselves and each other, while the source is seldom read, itself being written too."""
    import random

    rng = random.Random(seed)
    writes = [(m, rng.choice("aaaabbcdes")) for m in range(1, 400)]
    edges = {m: {u for u, p in (("s", 0.01), (d, 0.97), (rng.choice("abcdexs"), 0.1)) if rng.random() < p and (u != "s" or m < 200)} for m, d in writes}
    frame = spark.createDataFrame(writes, "msg_id BIGINT, entity_urn STRING")
    rows = spark.createDataFrame([(m, d, u) for m, d in writes for u in edges[m]], f"msg_id BIGINT, {EDGES}")
    got = source_freshness(frame, rows, "s").collect()
    assert sorted(tuple(r) for r in got) == sorted(freshness_by_hand(writes, edges, "s")) and got
