"""Lineage jobs over the plan log: edges, rejects, requests and graph refreshes.

Plan bodies are parsed once per job (``plan_facts``); every later step reads
the per-message facts, which are row-local and need no shuffle. Only the
graph refresh aggregates, and it does so by target with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.operators import graph, lineage
from auditline.operators.plans import parsed_plans, plan_body, plan_facts, plan_filter
from auditline.operators.tables import save_table
from auditline.session import materialize, new_workspace
from auditline.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plan_log")


def _facts(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Per-message plan facts; written once when a job reads them more than once."""
    facts = plan_facts(_log(spark, tables_dir))
    return materialize(facts) if reused else facts


def filter_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan messages of the log (msg_id, data); run events, other kinds and nulls dropped."""
    return plan_filter(_log(spark, tables_dir)).select("msg_id", "data")


def plan_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """msg_id and body: each plan message with every 1.2 header removed."""
    return plan_body(plan_filter(_log(spark, tables_dir))).select("msg_id", "body")


def parse_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per plan message: validity and a summary of the typed document."""
    parsed = parsed_plans(_log(spark, tables_dir))
    plan, valid = F.col("plan"), F.col("valid")
    return parsed.select(
        "msg_id",
        "valid",
        F.when(valid, plan["id"]).alias("plan_id"),
        F.when(valid, plan["extraInfo"]["appName"]).alias("app_name"),
        F.when(valid, plan["operations"]["write"]["extra"]["destinationType"]).alias("sink"),
        F.when(valid, F.size(plan["operations"]["reads"])).alias("n_reads"),
        F.when(valid, F.size(plan["attributes"])).alias("n_attributes"),
        F.when(valid, F.size(plan["extraInfo"]["dataTypes"])).alias("n_types"),
    ).withColumns(
        {
            # size() of a null array is -1 when ANSI mode is off; keep it null either way.
            c: F.when(F.col(c) >= 0, F.col(c))
            for c in ("n_reads", "n_attributes", "n_types")
        }
    )


def list_plan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write msg_id and reason of every faulty plan message as a quarantine table; read it back."""
    path = f"{new_workspace(spark, 'plan_rejects')}/rejects"
    lineage.plan_rejects(_facts(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def list_write_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """msg_id, target and entity_urn of every plan with a hudi target."""
    return lineage.write_target(_facts(spark, tables_dir))


def list_read_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every read of every parsed plan with its position and db.table name."""
    return lineage.read_sources(parsed_plans(_log(spark, tables_dir)))


def list_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed plan's distinct named sources in first-seen order."""
    return lineage.distinct_source_rows(_facts(spark, tables_dir))


def derive_lineage_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """msg_id, pos, downstream_urn, upstream_urn for every plan with a target."""
    return lineage.lineage_edges(_facts(spark, tables_dir))


def render_edge_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan with a target: its entity URN and comma-joined edge text."""
    return lineage.edge_list(_facts(spark, tables_dir))


def build_lineage_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the remove and add requests of every plan, in delivery order, and read them back."""
    requests = lineage.lineage_requests(lineage.edge_list(_facts(spark, tables_dir)))
    path = f"{new_workspace(spark, 'lineage_requests')}/requests"
    lineage.ordered_for_delivery(requests).write.parquet(path)
    return spark.read.parquet(path)


def _graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_store")


def refresh_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored graph after every plan replaced its target's earlier edges."""
    facts = _facts(spark, tables_dir, reused=True)
    return graph.refresh_lineage(_graph(spark, tables_dir), facts, lineage.lineage_edges(facts), "replace")


def refresh_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored graph united with every plan edge; nothing removed."""
    facts = _facts(spark, tables_dir)
    return graph.refresh_lineage(
        _graph(spark, tables_dir), facts, lineage.lineage_edges(facts), "accumulate"
    )


def find_stale_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges that the latest clean plan of their target no longer lists."""
    facts = _facts(spark, tables_dir, reused=True)
    return graph.stale_edges(_graph(spark, tables_dir), facts, lineage.lineage_edges(facts))


def diff_replace_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges a replace refresh would add to or remove from the stored graph."""
    return graph.lineage_diff(_graph(spark, tables_dir), refresh_replace(spark, tables_dir))


def _declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "declared_edges")


def add_declared_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored graph united with every hand-declared addition, as a set."""
    return graph.add_edges(
        graph.edge_set(_graph(spark, tables_dir)),
        graph.declared_edges_with(_declared(spark, tables_dir), "add"),
    )


def remove_declared_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored graph without the hand-declared withdrawals."""
    return graph.remove_edges(
        _graph(spark, tables_dir), graph.declared_edges_with(_declared(spark, tables_dir), "remove")
    )


def sync_declared_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply declarations in order to the stored graph; write and register the new graph."""
    synced = graph.declared_edge_sync(_graph(spark, tables_dir), _declared(spark, tables_dir))
    path = f"{new_workspace(spark, 'declared_sync')}/edges"
    return save_table(spark, synced, path, "lineage.declared_graph")


def lineage_job(
    spark: SparkSession,
    plan_log: DataFrame,
    stored_graph: DataFrame,
    out_dir: str,
    graph_table: str = "lineage.graph",
    mode: str = "replace",
) -> dict[str, DataFrame]:
    """The lineage job: parse the log once, write rejects, edges, requests and the new graph.

    The per-message facts are written first and every output is derived from
    that table, so the bodies are parsed once and a lost executor costs only
    the step it was running. The refreshed graph goes to a new location and
    is registered as ``graph_table``; the stored graph is never overwritten.
    """
    facts_path = f"{out_dir}/plan_facts"
    plan_facts(plan_log).write.mode("overwrite").parquet(facts_path)
    facts = spark.read.parquet(facts_path)
    outputs = {
        "rejects": lineage.plan_rejects(facts),
        "edges": lineage.lineage_edges(facts),
        "requests": lineage.ordered_for_delivery(lineage.lineage_requests(lineage.edge_list(facts))),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in outputs}
    refreshed = graph.refresh_lineage(stored_graph, facts, written["edges"], mode)
    written["graph"] = save_table(spark, refreshed, f"{out_dir}/graph", graph_table)
    return written


def run_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lineage job on the tables; return the refreshed graph as registered."""
    out = lineage_job(
        spark, _log(spark, tables_dir), _graph(spark, tables_dir), new_workspace(spark, "lineage")
    )
    return out["graph"]


def audit_stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges with hygiene issues, including edges no plan in the log supports."""
    edges = lineage.lineage_edges(_facts(spark, tables_dir))
    return graph.edge_audit(_graph(spark, tables_dir), edges)
