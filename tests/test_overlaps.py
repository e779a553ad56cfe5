"""Overlapping runs and plans without runs against nested loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from auditline.operators.overlaps import overlapping_runs
from auditline.operators.plans import plan_facts, run_events
from auditline.sources.tables import read_table
from auditline.streaming.missing_runs import start_missing_run_stream, stream_missing_runs
from auditline.streaming.sinks import run_to_end
from tests.test_streaming import _land, _split

URN = "urn:li:dataset:(urn:li:dataPlatform:hive,{},PROD)".format
RUNS = "msg_id BIGINT, start_us BIGINT, end_us BIGINT, target STRING, sources ARRAY<STRING>"


def nested_loop(runs):
    """Pairs from (msg_id, start, end, target, sources) tuples."""
    found, writers = set(), {}
    for run in runs:
        writers.setdefault(run[3], []).append(run)
    for r, s1, e1, _, sources in runs:
        for source in sources or []:
            for w, s2, e2, *_ in writers.get(source, []):
                if r != w and min(e1, e2) > max(s1, s2):
                    found.add((URN(source), r, w, min(e1, e2) - max(s1, s2)))
    return found


def test_overlaps_equal_nested_loop(spark):
    rng = random.Random(4)
    runs = []
    for m in range(250):
        start, length = rng.randrange(10_000), rng.choice([0, 1, 7, 50, 400, 9000])
        sources = rng.choice([None, [], ["a"], ["a", "b"], ["b", "c", "a"]])
        runs.append((m, start, start + length, rng.choice([None, "a", "b", "c"]), sources))
    got = overlapping_runs(spark.createDataFrame(runs, RUNS)).collect()
    assert {tuple(r) for r in got} == nested_loop(runs) and len(got) == len(nested_loop(runs))
    assert overlapping_runs(spark.createDataFrame([], RUNS)).count() == 0


@pytest.fixture(scope="module")
def expected_missing(spark, sf001):
    log = read_table(spark, sf001, "plan_log")
    micros = lambda df, *names: [tuple(r) for r in df.select(*names, F.unix_micros("received_at")).collect()]
    hour, runs = 3_600_000_000, {}
    for plan_id, at in micros(run_events(log), "plan_id"):
        runs.setdefault(plan_id, []).append(at)
    end = max(at for (at,) in micros(log))
    return {
        (msg_id, plan_id) for msg_id, plan_id, at in micros(plan_facts(log).where("valid"), "msg_id", "plan_id")
        if end - at > hour and (plan_id is None or not any(abs(at - run) <= hour for run in runs.get(plan_id, [])))
    }


def test_plans_without_runs_in_one_go(spark, sf001, expected_missing):
    got = [(r.msg_id, r.plan_id) for r in stream_missing_runs(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_missing != set()


def test_plans_without_runs_over_splits_and_restarts(spark, sf001, scratch_dir, expected_missing):
    files = _split(spark, read_table(spark, sf001, "plan_log"), "plan_log", "msg_id", 5, scratch_dir)
    landing, sink, ck = f"{scratch_dir}/landing", f"{scratch_dir}/missing", f"{scratch_dir}/ck"
    for start, stop in ((0, 2), (2, len(files))):
        _land(files, landing, "plan_log", start, stop)
        run_to_end(start_missing_run_stream(spark, landing, sink, ck, max_files_per_trigger=1))
    got = [(r.msg_id, r.plan_id) for r in spark.read.parquet(sink).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_missing
