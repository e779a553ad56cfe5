"""Column lineage against a recursive search in plain Python."""

from __future__ import annotations

import json

from auditline.operators.columns import column_impact, column_lineage
from auditline.operators.plans import PLAN_HEADER
from auditline.plans.column_jobs import IMPACT_COLUMN, IMPACT_TABLE, report_column_impact

URN = "urn:li:dataset:(urn:li:dataPlatform:hive,{},PROD)".format
DDL = "msg_id BIGINT, received_at TIMESTAMP, data STRING"


def by_hand(msg_id, data):
    """All links of one plan, found by walking its references."""
    if not (data or "").startswith("ExecutionPlan"):
        return set()
    try:
        plan = json.loads(data.replace(PLAN_HEADER, ""))
    except ValueError:
        return set()
    operations = plan["operations"]
    write = operations["write"]
    options = write.get("params") or {}
    target = [options.get(f"hoodie.datasource.hive_sync.{part}") for part in ("database", "table")]
    if write["extra"]["destinationType"] != "hudi" or None in target:
        return set()
    tables, names = {}, {a["id"]: a.get("name") for a in plan.get("attributes") or []}
    for read in operations.get("reads") or []:
        ident = (read.get("params") or {}).get("table", {}).get("identifier", {})
        source = f"{ident['database']}.{ident['table']}" if ident.get("database") and ident.get("table") else None
        for attribute in read.get("output") or []:
            tables.setdefault(attribute, set()).add(source)
    functions = (plan.get("expressions") or {}).get("functions") or []
    refs = {n["id"]: n.get("childRefs") or [] for n in [*(plan.get("attributes") or []), *functions]}
    found = set()
    for operation in [*(operations.get("reads") or []), *(operations.get("other") or [])]:
        if operation["id"] not in (write.get("childIds") or []):
            continue
        for written in operation.get("output") or []:
            seen, todo = set(), [written]
            while todo:
                node = todo.pop()
                if node in seen or node not in refs:
                    continue
                seen.add(node)
                if node in tables:
                    found |= {(msg_id, URN(".".join(target)), names.get(written), URN(t), names[node]) for t in tables[node] if t and written in names}
                else:
                    todo += [r.get("__attrId") or r.get("__exprId") for r in refs[node]]
    return found


def test_whole_log_equals_recursive_search(spark, sf001, data_root):
    import os

    for folder in (sf001, os.path.join(data_root, "odd")):
        log = spark.read.parquet(f"{folder}/linked_plans.parquet")
        expected = set().union(*(by_hand(r.msg_id, r.data) for r in log.collect()))
        got = [tuple(r) for r in column_lineage(log).collect()]
        assert len(got) == len(set(got)) and set(got) == expected and expected


def linked_plan(target, attributes, functions, read=("ods", "a"), written=("w",), reads=None):
    """A made-up plan that writes ``written`` and reads ``r1`` and ``r2`` from one table."""
    reads = reads or [{"id": "op-r", "output": ["r1", "r2"], "params": {"table": {"identifier": {"database": read[0], "table": read[1]}}}}]
    database, table = target.split(".")
    return PLAN_HEADER + json.dumps({
        "operations": {
            "write": {"childIds": ["op-1"], "extra": {"destinationType": "hudi"}, "params": {"hoodie.datasource.hive_sync.database": database, "hoodie.datasource.hive_sync.table": table}},
            "reads": reads, "other": [{"id": "op-1", "output": list(written)}],
        },
        "attributes": attributes, "expressions": {"functions": functions},
    })


ROOTS = [{"id": "r1", "name": "x"}, {"id": "r2", "name": "y", "childRefs": [{"__exprId": "e0"}]}]
ref = lambda i: [{"__exprId": i}]


def test_long_chains_cycles_and_missing_ids(spark):
    chain = [{"id": f"e{i}", "childRefs": ref(f"e{i + 1}")} for i in range(150)] + [{"id": "e150", "childRefs": [{"__attrId": "r1"}]}]
    cycle = [{"id": "e0", "childRefs": ref("e1")}, {"id": "e1", "childRefs": [{"__exprId": "e0"}, {"__attrId": "r2"}, {"__attrId": "gone"}]}]
    w = {"id": "w", "name": "W", "childRefs": ref("e0")}
    plans = [
        linked_plan("d.chain", [w, *ROOTS], chain[::-1]), linked_plan("d.cycle", [*ROOTS, w], cycle),
        linked_plan("d.as_read", ROOTS, [], written=("r1", "r1", "unknown")),
        linked_plan("d.constant", [{**w, "childRefs": []}, *ROOTS], []), linked_plan("d.empty", [], []),
    ]
    got = column_lineage(spark.createDataFrame([(i, None, p) for i, p in enumerate(plans)], DDL)).collect()
    assert sorted((r.entity_urn, r.column_name, r.source_column) for r in got) == [
        (URN("d.as_read"), "x", "x"), (URN("d.chain"), "W", "x"), (URN("d.cycle"), "W", "y"),
    ]


def search(links, root):
    hops, frontier, found = 0, {root}, {}
    while frontier:
        hops += 1
        frontier = {down for down, up in links if up in frontier} - set(found)
        found |= dict.fromkeys(frontier, hops)
    return {(*node, n) for node, n in found.items()}


def test_impact_equals_plain_search(spark, sf001):
    log = spark.read.parquet(f"{sf001}/linked_plans.parquet").collect()
    links = {((e, c), (s, k)) for row in log for _, e, c, s, k in by_hand(row.msg_id, row.data)}
    expected = search(links, (IMPACT_TABLE, IMPACT_COLUMN))
    assert {tuple(r) for r in report_column_impact(spark, sf001).collect()} == expected and expected


def test_impact_on_a_cycle(spark):
    rows = [("b", "1", "a", "1"), ("c", "1", "b", "1"), ("a", "1", "c", "1"), ("c", "2", "b", "2"), ("b", "1", "a", "1")]
    lineage = spark.createDataFrame(rows, "entity_urn STRING, column_name STRING, source_urn STRING, source_column STRING")
    assert {tuple(r) for r in column_impact(lineage, "a", "1").collect()} == {("b", "1", 1), ("c", "1", 2), ("a", "1", 3)}
    assert column_impact(lineage, "z", "1").count() == 0
