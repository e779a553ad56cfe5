"""Streaming jobs survive stops and restarts and end equal to the batch jobs."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from auditline.operators.lineage import lineage_edges, plan_rejects
from auditline.operators.plans import plan_facts
from auditline.sources.tables import read_table
from auditline.streaming.feed_upsert import current_store, start_feed_upsert
from auditline.streaming.lineage_stream import (
    EDGE_SCHEMA,
    TARGET_STATE_SCHEMA,
    start_lineage_stream,
    start_reject_stream,
    start_target_state_stream,
)
from auditline.streaming.sinks import read_batches, read_current, run_to_end


def _split(spark, df, name, order_col, parts, scratch):
    """Write ``df`` as ``parts`` files named ``<name>-<i>.parquet`` in arrival order."""
    staged = f"{scratch}/staged-{name}"
    df.repartitionByRange(parts, order_col).write.parquet(staged)
    files = sorted(glob.glob(f"{staged}/part-*.parquet"))
    return files


def _land(files, landing, name, start, stop):
    os.makedirs(landing, exist_ok=True)
    for i in range(start, stop):
        shutil.copy(files[i], f"{landing}/{name}-{i:03d}.parquet")


def test_lineage_stream_restarts_without_loss_or_duplicates(spark, sf001, scratch_dir):
    log = read_table(spark, sf001, "plan_log")
    files = _split(spark, log, "plan_log", "msg_id", 4, scratch_dir)
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(files, landing, "plan_log", 0, 2)
    run_to_end(start_lineage_stream(spark, landing, out, ck, max_files_per_trigger=1))
    _land(files, landing, "plan_log", 2, len(files))
    run_to_end(start_lineage_stream(spark, landing, out, ck, max_files_per_trigger=1))
    run_to_end(start_lineage_stream(spark, landing, out, ck))
    got = sorted(read_batches(spark, f"{out}/edges", EDGE_SCHEMA).collect())
    want = sorted(lineage_edges(plan_facts(log)).collect())
    assert got == want
    rejects = sorted(read_batches(spark, f"{out}/rejects", "msg_id BIGINT, reason STRING").collect())
    assert rejects == sorted(plan_rejects(plan_facts(log)).collect())


def test_reject_stream_appends_each_reject_once(spark, sf001, scratch_dir):
    log = read_table(spark, sf001, "plan_log")
    files = _split(spark, log, "plan_log", "msg_id", 3, scratch_dir)
    landing, sink, ck = f"{scratch_dir}/landing", f"{scratch_dir}/rejects", f"{scratch_dir}/ck"
    _land(files, landing, "plan_log", 0, 1)
    run_to_end(start_reject_stream(spark, landing, sink, ck))
    _land(files, landing, "plan_log", 1, len(files))
    run_to_end(start_reject_stream(spark, landing, sink, ck, max_files_per_trigger=1))
    got = sorted(spark.read.parquet(sink).select("msg_id", "reason").collect())
    assert got == sorted(plan_rejects(plan_facts(log)).collect())


def test_target_state_counts_across_batches(spark, sf001, scratch_dir):
    log = read_table(spark, sf001, "plan_log")
    files = _split(spark, log, "plan_log", "msg_id", 3, scratch_dir)
    landing, state, ck = f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/ck"
    _land(files, landing, "plan_log", 0, 2)
    run_to_end(start_target_state_stream(spark, landing, state, ck, max_files_per_trigger=1))
    _land(files, landing, "plan_log", 2, len(files))
    run_to_end(start_target_state_stream(spark, landing, state, ck))
    got = sorted(read_current(spark, state, TARGET_STATE_SCHEMA).collect())
    want = sorted(
        plan_facts(log).where(F.col("entity_urn").isNotNull()).groupBy("entity_urn")
        .agg(F.max("msg_id").alias("latest_msg_id"), F.count(F.lit(1)).alias("n_plans")).collect()
    )
    assert got == want


def test_feed_upsert_newest_version_wins_whatever_the_arrival_order(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "company_feed")
    store = read_table(spark, sf001, "company_ods")
    # Files arrive out of version order: split on a hash, not on extracted_at.
    files = _split(spark, feed.withColumn("_h", F.xxhash64("co_id", "load_batch")), "feed", "_h", 3, scratch_dir)
    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(files, landing, "company_feed", 0, 1)
    run_to_end(start_feed_upsert(spark, landing, store, out, ck))
    _land(files, landing, "company_feed", 1, len(files))
    run_to_end(start_feed_upsert(spark, landing, store, out, ck, max_files_per_trigger=1))
    result = current_store(spark, out)
    keyed = feed.where(F.col("co_id").isNotNull()).select("co_id", "extracted_at", "load_batch")
    best = keyed.unionByName(store.select("co_id", "extracted_at", "load_batch")).groupBy("co_id").agg(
        F.max(F.struct("extracted_at", "load_batch")).alias("v")
    )
    got = result.select("co_id", F.struct("extracted_at", "load_batch").alias("v"))
    assert result.count() == best.count() == result.select("co_id").distinct().count()
    assert got.exceptAll(best).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == feed.where(F.col("co_id").isNull()).count()


def test_run_windows_count_every_event_across_restarts(spark, sf001, scratch_dir):
    from auditline.operators.plans import run_events
    from auditline.streaming.lineage_stream import WINDOW_SCHEMA, start_run_window_stream

    log = read_table(spark, sf001, "plan_log")
    files = _split(spark, log, "plan_log", "received_at", 4, scratch_dir)
    landing, state, ck = f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/ck"
    _land(files, landing, "plan_log", 0, 2)
    run_to_end(start_run_window_stream(spark, landing, state, ck, max_files_per_trigger=1))
    _land(files, landing, "plan_log", 2, len(files))
    run_to_end(start_run_window_stream(spark, landing, state, ck, max_files_per_trigger=1))
    got = sorted(read_current(spark, state, WINDOW_SCHEMA).collect())
    events = run_events(log)
    want = sorted(
        events.groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_runs"), F.count("error").alias("n_failed"),
             F.max("duration_ns").alias("max_duration_ns"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "n_runs", "n_failed", "max_duration_ns")
        .collect()
    )
    assert got == want


def test_replaying_a_feed_batch_changes_nothing(spark, sf001, scratch_dir):
    import datetime as dt

    from auditline.streaming.feed_upsert import initialise_store, merge_batch

    store = read_table(spark, sf001, "company_ods")
    feed = read_table(spark, sf001, "company_feed")
    out = f"{scratch_dir}/out"
    initialise_store(spark, out, store, 8)
    when = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    merge_batch(spark, feed, out, store.columns, 8, when, 0)
    once = sorted(current_store(spark, out).collect())
    merge_batch(spark, feed, out, store.columns, 8, when + dt.timedelta(days=1), 0)
    assert sorted(current_store(spark, out).collect()) == once


def test_merge_updates_replaces_keys_and_replays_cleanly(spark, scratch_dir):
    from auditline.streaming.sinks import merge_updates

    table = f"{scratch_dir}/state"
    schema = "k STRING, n BIGINT"
    merge_updates(spark.createDataFrame([("a", 1), ("b", 1)], schema), table, ["k"], 0)
    update = spark.createDataFrame([("b", 2), ("c", 1)], schema)
    merge_updates(update, table, ["k"], 1)
    merge_updates(update, table, ["k"], 1)
    assert sorted(read_current(spark, table, schema).collect()) == [("a", 1), ("b", 2), ("c", 1)]


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch_dir):
    from auditline.streaming import feed_upsert, lineage_stream

    for name in ("plan_log", "company_feed", "company_ods"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for stream in (
        lineage_stream.stream_lineage_edges, lineage_stream.stream_plan_rejects,
        lineage_stream.stream_latest_target_plans, lineage_stream.stream_run_windows,
    ):
        one, folder = stream(spark, sf001), stream(spark, scratch_dir)
        assert one.count() > 0 and sorted(one.collect()) == sorted(folder.collect())
    versions = ["co_id", "extracted_at", "load_batch", "from_store"]
    one, folder = (feed_upsert.stream_feed_upsert(spark, d).select(*versions) for d in (sf001, scratch_dir))
    assert one.count() > 0 and sorted(one.collect()) == sorted(folder.collect())


def test_feed_batch_that_stops_before_its_commit_loses_nothing(spark, sf001, scratch_dir, monkeypatch):
    import datetime as dt

    from auditline.streaming import feed_upsert

    store, feed = read_table(spark, sf001, "company_ods"), read_table(spark, sf001, "company_feed")
    feed_upsert.initialise_store(spark, scratch_dir, store, 8)
    before = sorted(r.co_id for r in current_store(spark, scratch_dir).collect())
    merge = lambda: feed_upsert.merge_batch(
        spark, feed, scratch_dir, store.columns, 8, dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc), 0
    )
    whole_write = feed_upsert._write_version

    def stopped(df, out_dir, version):
        df.write.partitionBy("bucket").parquet(f"{out_dir}/store/version={version}")
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(feed_upsert, "_write_version", stopped)
    with pytest.raises(RuntimeError):
        merge()
    assert sorted(r.co_id for r in current_store(spark, scratch_dir).collect()) == before
    monkeypatch.setattr(feed_upsert, "_write_version", whole_write)
    merge()
    rows = {r.co_id: r for r in current_store(spark, scratch_dir).collect()}
    assert set(before) <= set(rows)
    newest = {}
    for r in feed.where("co_id IS NOT NULL").collect():
        newest.setdefault(r.co_id, []).append(r)
    for r in store.collect():
        best = max(((x.extracted_at, x.load_batch) for x in newest.get(r.co_id, [])), default=None)
        kept = best is None or (r.extracted_at, r.load_batch) >= best
        assert rows[r.co_id].from_store == kept
        if kept:
            assert [rows[r.co_id][c] for c in store.columns] == list(r)
        else:
            own = [x for x in newest[r.co_id] if (x.extracted_at, x.load_batch) == best]
            assert rows[r.co_id].co_name in {x.co_name for x in own}
