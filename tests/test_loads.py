"""Audited loads on hand-written tables: numbering, audit columns, dedup, overwrite, merge."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from auditline.functions.time import LEGACY_PARSER_SETTINGS, load_clock, parse_legacy_time
from auditline.operators.audit import EmptySourceError, ods_enrich
from auditline.operators.dedup import global_upsert, latest_per_key
from auditline.plans import loads
from auditline.plans.loads import ods_load
from auditline.session import session_conf
from auditline.sources.tables import read_table

L2024 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
L2025 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "co_id BIGINT, co_name STRING"
ROWS = [(30, "gamma"), (10, "alpha"), (20, "beta-1"), (20, "beta-2")]


def test_load_clock_values():
    clock = load_clock(L2024)
    assert (clock.text, clock.epoch_ms, clock.year) == ("2024-01-01 00:00:00", 1704067200000, "2024")


def test_enrich_numbers_in_key_order_and_appends_audit_columns(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = ods_enrich(df, ["co_id", "co_name"], load_clock(L2024))
    assert out.columns == ["co_id", "co_name", "uuid", "data_createtime", "data_updatetime", "status", "ts", "partitionpath"]
    got = {(r.co_id, r.co_name): r.uuid for r in out.collect()}
    assert got == {(30, "gamma"): 4, (10, "alpha"): 1, (20, "beta-1"): 2, (20, "beta-2"): 3}
    row = out.first()
    assert (row.data_createtime, row.data_updatetime, row.status, row.ts, row.partitionpath) == (
        "2024-01-01 00:00:00", "2024-01-01 00:00:00", 1, 1704067200000, "2024"
    )


def test_existing_audit_names_are_replaced_in_place_and_others_kept(spark):
    df = spark.createDataFrame([(1, 9, "x", 5)], "co_id BIGINT, ts BIGINT, status STRING, uuid_mid INT")
    out = ods_enrich(df, ["co_id"], load_clock(L2024))
    assert out.columns[:4] == ["co_id", "ts", "status", "uuid_mid"]
    row = out.first()
    assert (row.ts, row.status, row.uuid_mid) == (1704067200000, 1, 5)


def test_latest_per_key_prefers_the_larger_uuid(spark):
    df = ods_enrich(spark.createDataFrame(ROWS, SCHEMA), ["co_id", "co_name"], load_clock(L2024))
    kept = {r.co_id: r.co_name for r in latest_per_key(df, "co_id", ["uuid"]).collect()}
    assert kept == {10: "alpha", 20: "beta-2", 30: "gamma"}


def test_null_key_is_numbered_first_and_fails_dedup(spark):
    df = spark.createDataFrame([*ROWS, (None, "nobody")], SCHEMA)
    numbered = ods_enrich(df, ["co_id", "co_name"], load_clock(L2024))
    assert numbered.where(F.col("co_id").isNull()).first().uuid == 1
    with pytest.raises(PySparkException):
        latest_per_key(numbered, "co_id", ["uuid"]).collect()


def test_complex_columns_pass_through(spark):
    df = spark.createDataFrame(
        [(1, decimal.Decimal("1.50"), [1, 2], {"k": "v"}, ("a", 2))],
        "co_id BIGINT, d DECIMAL(10,2), a ARRAY<INT>, m MAP<STRING,STRING>, s STRUCT<x: STRING, y: INT>",
    )
    row = ods_enrich(df, ["co_id"], load_clock(L2024)).first()
    assert (row.d, row.a, row.m, tuple(row.s)) == (decimal.Decimal("1.50"), [1, 2], {"k": "v"}, ("a", 2))


def test_load_overwrites_whole_table_and_registers_partitions(spark, scratch_dir):
    path, table = f"{scratch_dir}/store", "test_ods.company"
    first = ods_load(spark, spark.createDataFrame(ROWS, SCHEMA), "co_id", path, table, L2024)
    assert sorted((r.co_id, r.uuid) for r in first.collect()) == [(10, 1), (20, 3), (30, 4)]
    second = ods_load(spark, spark.createDataFrame([(20, "b"), (40, "d")], SCHEMA), "co_id", path, table, L2025)
    assert sorted((r.co_id, r.partitionpath) for r in second.collect()) == [(20, "2025"), (40, "2025")]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["partitionpath=2025"]


def test_empty_source_fails_and_leaves_the_table(spark, scratch_dir):
    path, table = f"{scratch_dir}/store", "test_ods.kept"
    ods_load(spark, spark.createDataFrame(ROWS, SCHEMA), "co_id", path, table, L2024)
    with pytest.raises(EmptySourceError):
        ods_load(spark, spark.createDataFrame([], SCHEMA), "co_id", path, table, L2025)
    assert spark.table(table).count() == 3


def test_rerun_with_same_load_time_gives_same_table(spark, scratch_dir):
    source = spark.createDataFrame(ROWS, SCHEMA)
    a = ods_load(spark, source, "co_id", f"{scratch_dir}/a", "test_ods.rerun_a", L2024).collect()
    b = ods_load(spark, source, "co_id", f"{scratch_dir}/b", "test_ods.rerun_b", L2024).collect()
    assert sorted(a) == sorted(b)


def _store(spark, rows):
    return spark.createDataFrame(rows, "co_id BIGINT, name STRING, ts BIGINT, partitionpath STRING")


def test_global_upsert_moves_updated_keys_to_their_new_partition(spark):
    stored = _store(spark, [(10, "a", 1, "2024"), (20, "b", 1, "2024"), (30, "c", 1, "2024")])
    incoming = _store(spark, [(20, "b2", 2, "2025"), (40, "d", 2, "2025")])
    merged = {r.co_id: (r.name, r.partitionpath) for r in global_upsert(stored, incoming, "co_id", ["ts"]).collect()}
    assert merged == {10: ("a", "2024"), 20: ("b2", "2025"), 30: ("c", "2024"), 40: ("d", "2025")}


def test_global_upsert_version_rules(spark):
    stored = _store(spark, [(10, "stored", 5, "2024"), (20, "stored", 5, "2024")])
    incoming = _store(spark, [(10, "older", 4, "2025"), (20, "equal", 5, "2025")])
    merged = {r.co_id: r.name for r in global_upsert(stored, incoming, "co_id", ["ts"]).collect()}
    assert merged == {10: "stored", 20: "equal"}
    again = {r.co_id: r.name for r in global_upsert(
        global_upsert(stored, incoming, "co_id", ["ts"]), incoming, "co_id", ["ts"]).collect()}
    assert again == merged


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05 03:04:05", dt.datetime(2024, 1, 5, 3, 4, 5)),
        ("2024-1-5 3:4:5", dt.datetime(2024, 1, 5, 3, 4, 5)),
        ("2024-01-05 03:04:05 junk", dt.datetime(2024, 1, 5, 3, 4, 5)),
        ("2024-02-30 00:00:00", None),
        ("junk", None),
        ("2019/03/07", None),
        ("", None),
        (" 2024-01-05 03:04:05", None),
        (None, None),
    ],
)
def test_legacy_time_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    with session_conf(spark, LEGACY_PARSER_SETTINGS):
        got = df.select(parse_legacy_time(F.col("t")).alias("v")).first().v
    assert got == expected


def test_enrich_latest_equals_numbering_every_row_then_dedup(spark):
    from auditline.operators.audit import enrich_latest, row_fingerprint

    rows = [(k % 7 if k % 5 else 3, f"n{k % 4}", k % 3) for k in range(200)]
    df = spark.createDataFrame(rows, "co_id BIGINT, co_name STRING, version INT")
    clock = load_clock(L2024)
    slow = latest_per_key(
        ods_enrich(df, [F.col("co_id"), F.col("version"), row_fingerprint(df)], clock), "co_id", ["uuid"]
    )
    fast = enrich_latest(df, "co_id", ["version"], clock)
    assert fast.columns == slow.columns
    assert sorted(fast.collect()) == sorted(slow.collect())


def test_tracked_load_logs_a_message_that_parses_back(spark, scratch_dir):
    from auditline.operators.plans import parsed_plans, plan_facts
    from auditline.operators.schemas import resolve_columns
    from auditline.plans.tracking import tracked_load

    source = spark.createDataFrame(
        [(1, "a", decimal.Decimal("2.50")), (1, "b", decimal.Decimal("3.00")), (2, "c", None)],
        "co_id BIGINT, co_name STRING, capital DECIMAL(18,2)",
    )
    log = spark.createDataFrame([(41, dt.datetime(2025, 1, 1), "x")], "msg_id BIGINT, received_at TIMESTAMP, data STRING")
    row = tracked_load(
        spark, source, "co_id", f"{scratch_dir}/store", "test_ods.tracked", ["src.feed"],
        log, f"{scratch_dir}/log", L2024,
    ).first()
    assert row.msg_id == 42
    logged = spark.read.parquet(f"{scratch_dir}/log")
    facts = plan_facts(logged, sinks=("hudi", "parquet")).first()
    assert (facts.target, facts.sources, facts.reason) == ("test_ods.tracked", ["src.feed"], None)
    columns = resolve_columns(parsed_plans(logged)).orderBy("pos").collect()
    table = spark.table("test_ods.tracked")
    assert sorted((c.column_name, c.native_type) for c in columns) == sorted(
        (f.name, f.dataType.jsonValue() if isinstance(f.dataType.jsonValue(), str) else f.dataType.typeName())
        for f in table.schema.fields
    )


def test_failed_load_logs_nothing(spark, scratch_dir):
    from auditline.plans.tracking import tracked_load

    log = spark.createDataFrame([(41, dt.datetime(2025, 1, 1), "x")], "msg_id BIGINT, received_at TIMESTAMP, data STRING")
    with pytest.raises(EmptySourceError):
        tracked_load(spark, spark.createDataFrame([], SCHEMA), "co_id", f"{scratch_dir}/store",
                     "test_ods.tracked_empty", ["src.feed"], log, f"{scratch_dir}/log", L2024)
    import os

    assert not os.path.exists(f"{scratch_dir}/log")


def test_filing_times_do_not_depend_on_the_session_time_zone(spark, sf001):
    times = lambda: {r.filing_id: r.at for r in loads.load_filings(spark, sf001).selectExpr("filing_id", "unix_micros(filed_ts) AS at").collect()}
    utc = times()
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert times() == utc


def test_tied_versions_that_differ_in_a_null_tag_are_skipped(spark, sf001):
    feed = read_table(spark, sf001, "company_feed").where("co_id IS NOT NULL AND co_name IS NOT NULL").limit(1)
    one = feed.withColumn("tags", F.array(F.lit("a")))
    other = feed.withColumn("tags", F.array(F.lit("a"), F.lit(None).cast("string")))
    store = read_table(spark, sf001, "company_ods").limit(0)
    assert loads.change_capture(store, one.union(one)).count() == 1
    assert loads.change_capture(store, one.union(other)).count() == 0


def test_filings_carry_the_details_of_their_time(spark, tiny):
    versions = {}
    for name in ("company_feed", "company_ods"):
        for r in read_table(spark, tiny, name).where("co_id IS NOT NULL").collect():
            versions.setdefault(r.co_id, []).append(((r.extracted_at, r.load_batch), (r.co_name, r.credit_code, r.city, r.industry)))
    got = loads.load_filings_with_details(spark, tiny).collect()
    assert [r.uuid for r in sorted(got, key=lambda r: r.filing_id)] == list(range(1, read_table(spark, tiny, "filings").count() + 1))
    for r in got:
        fits = [v for v in versions.get(r.co_id, []) if v[0][0] <= r.received_at]
        details = (r.co_name, r.credit_code, r.city, r.industry)
        newest = max((v[0] for v in fits), default=(None, None))
        assert r.version_at == newest[0]
        assert details in [d for v, d in fits if v == newest] or not fits and details == (None,) * 4
