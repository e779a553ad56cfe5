"""Tracked loads: an audited load that logs its own plan message after the write.

The message has the shape of the agent's plans (parquet sink, target in the
sync options, one read per declared source, the written columns with their
Spark type names), so the lineage and schema jobs read it like any other plan
when ``parquet`` is among the accepted sinks.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditline.operators.lineage import read_sources
from auditline.operators.plans import PLAN_HEADER, TARGET_DB_KEY, TARGET_TABLE_KEY, parsed_plans
from auditline.operators.tables import catalog_sync
from auditline.plans.loads import FEED_VERSION, FIRST_LOAD_TIME, feed_source_sql, ods_load
from auditline.session import new_workspace
from auditline.sources.tables import read_table, register_tables, sql_source, table_path


def _spark_type_name(data_type: T.DataType) -> str:
    value = data_type.jsonValue()
    return value if isinstance(value, str) else data_type.typeName()


def query_sources(df: DataFrame) -> tuple[list[str], list[str]]:
    """The catalog tables a query reads, as ``db.table``, and the paths it reads files from directly.

    Both come from the query as Spark has resolved it, each once and in the order of reading. Subqueries
    count, a view counts as the tables beneath it, and a name given by WITH stands for what its
    query reads, if it is used at all.
    """
    tables, paths, named, seen = {}, {}, {}, set()
    items = lambda found: [found.apply(i) for i in range(found.size())]

    def visit(node) -> None:
        kind = node.getClass().getSimpleName()
        if kind == "WithCTE":
            named.update({part.id(): part for part in items(node.cteDefs())})
            return visit(node.plan())
        if kind == "CTERelationRef" and node.cteId() in named and node.cteId() not in seen:
            seen.add(node.cteId())
            visit(named[node.cteId()])
        elif kind == "HiveTableRelation":
            tables[node.tableMeta().identifier().unquotedString().removeprefix("spark_catalog.")] = None
        elif kind == "LogicalRelation" and node.catalogTable().isDefined():
            tables[node.catalogTable().get().identifier().unquotedString().removeprefix("spark_catalog.")] = None
        elif kind == "LogicalRelation" and node.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths.update({path.toString(): None for path in items(node.relation().location().rootPaths())})
        elif kind == "DataSourceV2Relation" and node.identifier().isDefined():
            tables[node.identifier().get().toString()] = None
        for part in [*items(node.subqueries()), *items(node.children())]:
            visit(part)

    visit(df._jdf.queryExecution().analyzed())
    return list(tables), list(paths)


def load_message(
    msg_id: int, target: str, sources: list[str], schema: T.StructType, received_at: dt.datetime, paths: list[str] | None = None
) -> tuple[int, dt.datetime, str]:
    """A plan message describing a finished load: parquet sink, target, sources, written columns.

    Reads of ``paths`` have no table name; the lineage jobs report such a plan's sources as incomplete.
    """
    db, table = target.split(".", 1)
    type_names = sorted({_spark_type_name(f.dataType) for f in schema.fields})
    type_ids = {name: f"type-{i}" for i, name in enumerate(type_names)}
    reads = []
    for source in sources:
        sdb, stable = source.split(".", 1)
        reads.append({"params": {"table": {"identifier": {"database": sdb, "table": stable}}}})
    reads += [{"params": {"path": path}} for path in paths or []]
    document = {
        "id": f"load-{msg_id}",
        "name": "auditline.tracked_load",
        "operations": {
            "write": {
                "extra": {"destinationType": "parquet"},
                "params": {TARGET_DB_KEY: db, TARGET_TABLE_KEY: table},
            },
            "reads": reads,
        },
        "attributes": [
            {"id": f"attr-{i}", "name": f.name, "dataType": type_ids[_spark_type_name(f.dataType)]}
            for i, f in enumerate(schema.fields)
        ],
        "extraInfo": {
            "appName": "auditline.tracked_load",
            "dataTypes": [{"id": i, "name": n} for n, i in type_ids.items()],
        },
    }
    return msg_id, received_at, PLAN_HEADER + json.dumps(document, ensure_ascii=False)


def tracked_load(
    spark: SparkSession,
    source: str | DataFrame,
    key: str,
    path: str,
    table: str,
    sources: list[str] | None,
    plan_log: DataFrame,
    log_path: str,
    load_time: dt.datetime | None = None,
    tie_break: tuple[str, ...] = (),
) -> DataFrame:
    """Run ``ods_load`` and, only after the write succeeds, append one plan message to the log.

    The message names the given ``sources`` or, for None, what the source query reads.

    The message id is one more than the log's largest. The message has a
    ``parquet`` sink, so lineage jobs read it with ``sinks=('hudi', 'parquet')``.
    Returns the appended row.
    """
    df = sql_source(spark, source) if isinstance(source, str) else source
    sources, paths = query_sources(df) if sources is None else (sources, [])
    loaded = ods_load(spark, df, key, path, table, load_time, tie_break)
    top = plan_log.agg(F.max("msg_id")).first()[0]
    msg_id = (top or 0) + 1
    row = load_message(msg_id, table, sources, loaded.schema, dt.datetime.now(dt.timezone.utc), paths)
    message = spark.createDataFrame([row], "msg_id BIGINT, received_at TIMESTAMP, data STRING")
    message.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).where(F.col("msg_id") == msg_id).select("msg_id", "data")


def load_company_store_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed into ``ods.company_store`` and log the load as a plan message."""
    register_tables(spark, tables_dir, "company_feed")
    ws = new_workspace(spark, "tracked_load")
    return tracked_load(
        spark,
        feed_source_sql(),
        key="co_id",
        path=f"{ws}/company_store",
        table="ods.company_store",
        sources=["src.company_feed"],
        plan_log=read_table(spark, tables_dir, "plan_log"),
        log_path=f"{ws}/plan_log",
        load_time=FIRST_LOAD_TIME,
        tie_break=tuple(FEED_VERSION),
    )


KNOWN_COMPANIES_SQL = """
WITH store AS (SELECT co_id FROM src.filings)
SELECT co_id, count(*) AS n_versions FROM src.feed
WHERE co_id IN (SELECT co_id FROM src.known) AND co_id IN (SELECT co_id FROM store)
GROUP BY co_id
"""


def load_known_companies(spark: SparkSession, tables_dir: str, source: str = KNOWN_COMPANIES_SQL) -> DataFrame:
    """Load a query over the ``src`` tables into ``ods.known_company`` and log what it reads.

    ``src.feed``, ``src.store`` and ``src.filings`` are the company feed, the stored companies and the
    filings; the view ``src.known`` lists the stored companies. Returns a row per source table of the
    logged plan: ``msg_id``, ``target``, ``source`` and ``n_rows``, the rows loaded.
    """
    for name, stored in (("feed", "company_feed"), ("store", "company_ods"), ("filings", "filings")):
        catalog_sync(spark, table_path(tables_dir, stored), f"src.{name}", read_table(spark, tables_dir, stored), [])
    spark.sql("CREATE OR REPLACE VIEW src.known AS SELECT co_id FROM src.store")
    ws, target = new_workspace(spark, "known_company"), "ods.known_company"
    message = tracked_load(
        spark, source, key="co_id", path=f"{ws}/known_company", table=target, sources=None,
        plan_log=read_table(spark, tables_dir, "plan_log"), log_path=f"{ws}/plan_log", load_time=FIRST_LOAD_TIME,
    )
    rows = spark.table(target).agg(F.count("*").alias("n_rows"))
    named = read_sources(parsed_plans(message)).where("source IS NOT NULL")
    return named.join(F.broadcast(rows)).select("msg_id", F.lit(target).alias("target"), "source", "n_rows")
