"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest

from auditline.operators.lineage import lineage_edges
from auditline.operators.plans import plan_facts
from auditline.plans import delivery_jobs, loads
from auditline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lineage_edges_parse_once_and_push_the_header_filter(spark, sf001):
    plan = _plan(lineage_edges(plan_facts(read_table(spark, sf001, "plan_log"))))
    assert plan.count("from_json") == 1
    assert "StringStartsWith(data,ExecutionPlan)" in plan
    assert "Exchange hashpartitioning" not in plan


def test_latest_per_key_combines_before_the_shuffle(spark, sf001):
    plan = _plan(loads.latest_feed_versions(spark, sf001))
    assert "partial_max_by" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(delivery_jobs.classify_lineage_receipts(spark, sf001))
    assert "ReadSchema: struct<msg_id:bigint,step:int,entity_urn:string,status_code:int,sent_at:timestamp>" in plan
