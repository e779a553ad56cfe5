"""Lineage and schema operators on a hand-written plan log with every edge case."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from auditline.operators import graph, lineage, schemas
from auditline.operators.plans import EVENT_HEADER, PLAN_HEADER, parsed_plans, plan_facts, run_events
from auditline.plans.schema_jobs import with_target
from tests import plan_log_fixture as fx


def _facts(spark):
    return plan_facts(fx.plan_log(spark))


def test_plan_filter_keeps_only_plan_messages(spark):
    ids = {r.msg_id for r in parsed_plans(fx.plan_log(spark)).collect()}
    assert ids == {1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12}


def test_rejects_give_the_first_applying_reason(spark):
    rows = lineage.plan_rejects(_facts(spark)).collect()
    assert {r.msg_id: r.reason for r in rows} == fx.EXPECTED_REJECTS


def test_edges_keep_first_seen_order_and_self_edges(spark):
    rows = lineage.lineage_edges(_facts(spark)).collect()
    assert sorted(tuple(r) for r in rows) == sorted(fx.EXPECTED_EDGES)


def test_edge_text_is_empty_without_reads(spark):
    texts = {r.msg_id: r.edge_text for r in lineage.edge_list(_facts(spark)).collect()}
    assert texts[5] == ""
    assert texts[1] == (
        '{downstreamUrn: "' + fx.urn("dwd.x") + '",upstreamUrn :  "' + fx.urn("ods.b") + '"},'
        '{downstreamUrn: "' + fx.urn("dwd.x") + '",upstreamUrn :  "' + fx.urn("ods.a") + '"}'
    )


def test_requests_decode_to_query_and_empty_variables(spark):
    requests = lineage.lineage_requests(lineage.edge_list(_facts(spark))).where(F.col("msg_id") == 1)
    bodies = {r.step: json.loads(r.body) for r in requests.collect()}
    assert set(bodies) == {0, 1}
    assert bodies[0]["variables"] == {} and bodies[1]["variables"] == {}
    assert bodies[0]["query"].startswith("mutation updateLineage { updateLineage( input:{ edgesToAdd : [],")
    assert bodies[1]["query"].endswith("],edgesToRemove: []})}")


def test_refresh_from_empty_graph(spark):
    facts = _facts(spark)
    edges = lineage.lineage_edges(facts)
    empty = spark.createDataFrame([], "downstream_urn STRING, upstream_urn STRING")
    accumulate = graph.refresh_lineage(empty, facts, edges, "accumulate")
    replace = graph.refresh_lineage(empty, facts, edges, "replace")
    assert accumulate.count() == 7
    pairs = {tuple(r) for r in replace.collect()}
    assert len(pairs) == 6
    assert (fx.urn("dwd.x"), fx.urn("ods.b")) not in pairs


def test_replace_keeps_edges_of_targets_the_log_never_writes(spark):
    facts = _facts(spark)
    stored = spark.createDataFrame(
        [(fx.urn("dwd.x"), fx.urn("ods.old")), (fx.urn("dwd.q"), fx.urn("ods.q")), (fx.urn("dwd.w"), fx.urn("ods.w"))],
        "downstream_urn STRING, upstream_urn STRING",
    )
    pairs = {tuple(r) for r in graph.refresh_lineage(stored, facts, lineage.lineage_edges(facts)).collect()}
    assert (fx.urn("dwd.x"), fx.urn("ods.old")) not in pairs
    assert (fx.urn("dwd.q"), fx.urn("ods.q")) in pairs
    # dwd.w only has a plan rejected for an unnamed read: its stored edges stay.
    assert (fx.urn("dwd.w"), fx.urn("ods.w")) in pairs


def test_refresh_is_idempotent(spark):
    facts = _facts(spark)
    edges = lineage.lineage_edges(facts)
    once = graph.refresh_lineage(spark.createDataFrame([], "downstream_urn STRING, upstream_urn STRING"), facts, edges)
    twice = graph.refresh_lineage(once, facts, edges)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_resolved_columns_follow_dictionary_then_attribute_order(spark):
    parsed = parsed_plans(fx.plan_log(spark))
    rows = schemas.resolve_columns(parsed).where(F.col("msg_id") == 1).orderBy("pos").collect()
    assert [(r.pos, r.column_name, r.native_type) for r in rows] == [
        (0, "co_name", "string"),
        (1, "city", "string"),
        (2, "co_id", "long"),
        (3, "co_id", "long"),
    ]


def test_root_attributes_keep_original_positions(spark):
    parsed = parsed_plans(fx.plan_log(spark))
    rows = schemas.root_attributes(parsed).where(F.col("msg_id") == 1).orderBy("pos").collect()
    assert [(r.pos, r.column_name) for r in rows] == [(0, "co_id"), (1, "co_name"), (3, "city"), (5, "orphan"), (6, "co_id")]


def test_schema_record_and_request(spark):
    records = schemas.schema_records(with_target(parsed_plans(fx.plan_log(spark))))
    rows = records.collect()
    assert [r.msg_id for r in rows] == [1]
    record = rows[0]
    assert record.entity_urn == fx.urn("dwd.x") and record.schema_name == "dwd.x"
    assert [(f.pos, f.field_path, f.type_class) for f in record.fields] == [
        (0, "co_name", "STRING"), (1, "city", "STRING"), (2, "co_id", "NUMBER"), (3, "co_id", "NUMBER")
    ]
    body = json.loads(schemas.schema_requests(records).first().body)
    assert body["entityType"] == "dataset" and body["changeType"] == "UPSERT"
    assert body["entityUrn"] == fx.urn("dwd.x")
    assert [f["fieldPath"] for f in body["aspect"]["fields"]] == ["co_name", "city", "co_id", "co_id"]


def test_quotes_and_backslashes_are_escaped_in_edge_text(spark):
    # A made-up table name with a quote and a backslash.
    data = fx._plan("dwd", 'we"ird\\name', [fx._read("ods", "a")])
    log = spark.createDataFrame([(1, None, data)], "msg_id BIGINT, received_at TIMESTAMP, data STRING")
    text = lineage.edge_list(plan_facts(log)).first().edge_text
    assert 'we\\"ird\\\\name' in text
    body = json.loads(lineage.lineage_requests(lineage.edge_list(plan_facts(log))).first().body)
    assert 'we\\"ird\\\\name' in body["query"]


def test_declared_edge_added_twice_and_removed_twice(spark):
    edge = [(fx.urn("dwd.company"), fx.urn("ods.company"))]
    schema = "downstream_urn STRING, upstream_urn STRING"
    empty = spark.createDataFrame([], schema)
    one = spark.createDataFrame(edge, schema)
    twice = graph.add_edges(graph.add_edges(empty, one), one)
    assert twice.collect() == [tuple(edge[0])]
    gone = graph.remove_edges(graph.remove_edges(twice, one), one)
    assert gone.count() == 0


def test_text_that_is_not_one_json_object_is_invalid(spark):
    """Bodies made up for the test, each almost valid JSON."""
    from auditline.operators.plans import EVENT_HEADER, PLAN_HEADER, parsed_plans, run_events

    bad = ["{'id':'a'}", '{"id":"a"} trailing', '{"id":"a"}{"id":"b"}', '{"id":"a","timestamp":NaN}', "null", "[]", ""]
    good = '{"id":"a","timestamp":5}'
    for header, valid in (
        (PLAN_HEADER, lambda log: parsed_plans(log).where("valid")), (EVENT_HEADER, run_events),
    ):
        log = spark.createDataFrame(
            [(i, header + body) for i, body in enumerate([good, *bad])], "msg_id BIGINT, data STRING"
        ).selectExpr("msg_id", "current_timestamp() AS received_at", "data")
        assert [r.msg_id for r in valid(log).collect()] == [0]


# Texts made up to pass for one JSON object: something follows the object or closes what holds it.
NOT_ONE_OBJECT = [
    '{"id":"a"},"x":1', '{"id":"a"}}', '{"id":"a"},"value":{"id":"b"}', '{"id":"a"}],"x":[1', '{"id":"a"}],"value":[{"id":"b"}',
    '{"id":"a"},{"id":"b"}', '{"id":"a"}]', '{"id":"a"},', "null", "[]", "", '{"id":"a"} x', "{'id':'a'}", '"text"',
]


def test_only_whole_json_objects_are_plans_and_events(spark):
    good = ['{"id":"a"}', ' {"id":"a", "value":[1], "end":2}\n', "{}", '{"id":"]}"}']
    rows = [(i, None, PLAN_HEADER + body) for i, body in enumerate(NOT_ONE_OBJECT + good)]
    parsed = parsed_plans(spark.createDataFrame(rows, "msg_id BIGINT, received_at TIMESTAMP, data STRING"))
    assert sorted(r.msg_id for r in parsed.where("valid").collect()) == [len(NOT_ONE_OBJECT) + i for i in range(len(good))]
    event = lambda text: EVENT_HEADER + text.replace('"id":"a"', '"planId":"a","timestamp":1')
    rows = [(i, None, event(body)) for i, body in enumerate([*NOT_ONE_OBJECT, good[0]])]
    events = run_events(spark.createDataFrame(rows, "msg_id BIGINT, received_at TIMESTAMP, data STRING")).collect()
    assert [(r.msg_id, r.plan_id) for r in events] == [(len(NOT_ONE_OBJECT), "a")]
