"""Replacing tables under their readers, checks on written rows, and sources found from queries."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from auditline.operators.audit import EmptySourceError
from auditline.operators.tables import replace_live_table
from auditline.plans.loads import ods_load
from auditline.plans.tracking import load_known_companies, query_sources
from auditline.sources.tables import read_table

ROWS = "co_id BIGINT, name STRING"


def load(spark, rows, path, table, **options):
    return ods_load(spark, spark.createDataFrame(rows, ROWS), "co_id", path, table, **options)


@pytest.mark.parametrize("live", [True, False])
def test_failed_load_leaves_the_table(spark, scratch_dir, live):
    table, path = f"test_ods.kept_{live}", f"{scratch_dir}/store"
    load(spark, [(i, "old") for i in range(100)], path, table, live=live)
    with pytest.raises(PySparkException, match="a row breaks the check: small"):
        load(spark, [(i, "new") for i in range(200)], path, table, live=live, checks={"small": F.col("co_id") < 150})
    assert [tuple(r) for r in spark.table(table).groupBy("name").count().collect()] == [("old", 100)]
    load(spark, [(1, "new")], path, table, live=live, checks={"small": F.col("co_id") < 150})
    assert [r.name for r in spark.table(table).collect()] == ["new"]


def test_readers_of_a_live_table_finish_on_the_old_rows(spark, scratch_dir):
    table = "test_ods.live"
    frame = lambda rows, ddl: spark.createDataFrame(rows, ddl)
    replace_live_table(spark, frame([(1, 2023), (2, 2024)], "id INT, year INT"), scratch_dir, table, ["year"])
    reader = spark.table(table)
    after = replace_live_table(spark, frame([(3, "x", 2025)], "id INT, more STRING, year INT"), scratch_dir, table, ["year"])
    assert sorted(r.id for r in reader.collect()) == [1, 2]
    assert [tuple(r) for r in after.collect()] == [tuple(r) for r in spark.table(table).collect()] == [(3, "x", 2025)]
    replace_live_table(spark, frame([(4,)], "id INT"), scratch_dir, table)
    assert spark.table(table).columns == ["id"]


def test_plain_table_becomes_live(spark, scratch_dir):
    load(spark, [(1, "a")], f"{scratch_dir}/a", "test_ods.turned")
    load(spark, [(2, "b")], f"{scratch_dir}/b", "test_ods.turned", live=True)
    assert [r.co_id for r in spark.table("test_ods.turned").collect()] == [2]


def test_sources_come_from_the_resolved_query(spark, scratch_dir):
    for name in ("a", "b", "c", "d"):
        load(spark, [(1, name)], f"{scratch_dir}/{name}", f"test_src.{name}")
    spark.sql("CREATE OR REPLACE VIEW test_src.v AS WITH a AS (SELECT * FROM test_src.b) SELECT * FROM a")
    spark.sql("SELECT * FROM test_src.d").createOrReplaceTempView("temporary")
    cases = {
        "SELECT 1 AS x": [], "SELECT * FROM test_src.a": ["a"], "SELECT * FROM test_src.v JOIN test_src.v w USING (co_id)": ["b"],
        "WITH a AS (SELECT * FROM test_src.c) SELECT * FROM a": ["c"],
        "WITH a AS (SELECT * FROM test_src.c), unused AS (SELECT * FROM test_src.d) SELECT * FROM a x, a y": ["c"],
        "SELECT (SELECT max(co_id) FROM test_src.b) AS m FROM test_src.a WHERE EXISTS (SELECT 1 FROM test_src.c WHERE c.co_id IN (SELECT co_id FROM temporary))": ["a", "b", "c", "d"],
        "SELECT co_id FROM test_src.a UNION SELECT co_id FROM test_src.a -- test_src.b": ["a"],
    }
    for sql, tables in cases.items():
        found, paths = query_sources(spark.sql(sql))
        assert sorted(found) == [f"test_src.{name}" for name in tables] and not paths, sql
    spark.range(3).write.parquet(f"{scratch_dir}/files")
    found, (path,) = query_sources(spark.read.parquet(f"{scratch_dir}/files").join(spark.table("test_src.a")))
    assert found == ["test_src.a"] and path.endswith("/files")


def test_known_companies_name_what_was_read(spark, tiny):
    rows = load_known_companies(spark, tiny).collect()
    feed, stored, filed = (read_table(spark, tiny, t).where("co_id IS NOT NULL").select("co_id").distinct() for t in ("company_feed", "company_ods", "filings"))
    n, top = feed.intersect(stored).intersect(filed).count(), read_table(spark, tiny, "plan_log").agg(F.max("msg_id")).first()[0]
    assert {tuple(r) for r in rows} == {(top + 1, "ods.known_company", f"src.{s}", n) for s in ("feed", "store", "filings")}
    with pytest.raises(EmptySourceError):
        load_known_companies(spark, tiny, "SELECT co_id FROM src.feed WHERE co_id < 0 AND co_id > 0")
