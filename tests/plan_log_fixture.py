"""A hand-written plan log covering every reject reason and edge case.

All messages are made up for the tests; they follow the agent's format, a
header followed by JSON.
"""

from __future__ import annotations

import json

HEADER = "ExecutionPlan (apiVersion: 1.2):"


def _read(db, table):
    ident = {}
    if db is not None:
        ident["database"] = db
    if table is not None:
        ident["table"] = table
    return {"params": {"table": {"identifier": ident}}}


def _plan(target_db, target_table, reads, sink="hudi", attributes=None, types=None, app="app_a", plan_id=None):
    params = {}
    if target_db is not None:
        params["hoodie.datasource.hive_sync.database"] = target_db
    if target_table is not None:
        params["hoodie.datasource.hive_sync.table"] = target_table
    operations = {"write": {"extra": {"destinationType": sink}, "params": params}}
    if reads is not None:
        operations["reads"] = reads
    doc = {
        "id": plan_id or f"plan-{target_table}",
        "operations": operations,
        "attributes": attributes or [],
        "extraInfo": {"appName": app, "dataTypes": types or []},
    }
    return HEADER + json.dumps(doc)


FIRST_PLAN = _plan(
    "dwd", "x",
    [_read("ods", "b"), _read("ods", "a"), _read("ods", "b")],
    attributes=[
        {"name": "co_id", "dataType": "t1"},
        {"name": "co_name", "dataType": "t0"},
        {"name": "uuid", "dataType": "t1", "childRefs": ["a0"]},
        {"name": "city", "dataType": "t0", "childRefs": ""},
        {"name": "flag", "dataType": "t0", "childRefs": []},
        {"name": "orphan", "dataType": "t9"},
        {"name": "co_id", "dataType": "t1"},
    ],
    types=[{"id": "t0", "name": "string"}, {"id": "t1", "name": "long"}],
)

MESSAGES = [
    (1, FIRST_PLAN),
    (2, 'ExecutionEvent (apiVersion: 1.2):{"planId": "p", "timestamp": 1}'),
    (3, _plan("dwd", "x", [_read("ods", "a"), _read("ods", "c")])),
    (4, _plan("dwd", "y", [_read("ods", "a")], sink="parquet")),
    (5, _plan("dwd", "y", [])),
    (6, _plan("dwd", "z", [{"params": {"path": "hdfs://warehouse/raw/file"}}, _read("ods", "a")])),
    (7, _plan("dwd", "w", [_read(None, "t")])),
    (8, _plan("dwd", None, [_read("ods", "a")])),
    (9, FIRST_PLAN.replace("1.2", "1.1", 1)),
    (10, HEADER + '{"operations":'),
    (11, _plan("dwd", "s", [_read("dwd", "s"), _read("ods", "A"), _read("ods", "a")])),
    (12, _plan("dwd", "u", None)),
    (13, None),
]

EXPECTED_REJECTS = {
    4: "unsupported_sink",
    6: "unnamed_source",
    7: "unnamed_source",
    8: "missing_target",
    9: "bad_json",
    10: "bad_json",
    12: "missing_reads",
}


def urn(name: str) -> str:
    return f"urn:li:dataset:(urn:li:dataPlatform:hive,{name},PROD)"


EXPECTED_EDGES = [
    (1, 0, urn("dwd.x"), urn("ods.b")),
    (1, 1, urn("dwd.x"), urn("ods.a")),
    (3, 0, urn("dwd.x"), urn("ods.a")),
    (3, 1, urn("dwd.x"), urn("ods.c")),
    (6, 0, urn("dwd.z"), urn("ods.a")),
    (11, 0, urn("dwd.s"), urn("dwd.s")),
    (11, 1, urn("dwd.s"), urn("ods.A")),
    (11, 2, urn("dwd.s"), urn("ods.a")),
]


def plan_log(spark):
    import datetime as dt

    base = dt.datetime(2025, 1, 1)
    rows = [(m, base + dt.timedelta(hours=m), d) for m, d in MESSAGES]
    return spark.createDataFrame(rows, "msg_id BIGINT, received_at TIMESTAMP, data STRING")
