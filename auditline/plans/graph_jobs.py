"""Traversals of lineage graphs: impact of a source, ancestors, cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.functions.text import dataset_urn
from auditline.operators import graph, reruns
from auditline.operators.lineage import lineage_edges, repair_requests
from auditline.operators.plans import plan_facts, run_events
from auditline.session import materialize
from auditline.sources.tables import read_table

# The source whose downstream impact is reported by default.
IMPACT_ROOT = "ods.company_info"


def downstream_impact(spark: SparkSession, tables_dir: str, root: str = IMPACT_ROOT) -> DataFrame:
    """Datasets that depend on ``root`` directly or transitively, per the plan log's edges."""
    edges = lineage_edges(plan_facts(read_table(spark, tables_dir, "plan_log")))
    roots = spark.range(1).select(dataset_urn(F.lit(root)).alias("urn"))
    return graph.reachable_from(edges, roots)


def stored_upstream_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dataset_urn, ancestor_urn, hops over the stored lineage graph."""
    return graph.upstream_closure(read_table(spark, tables_dir, "edge_store"))


def stored_lineage_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets on a cycle of the stored graph with the shortest cycle length."""
    return graph.cycles(read_table(spark, tables_dir, "edge_store"))


def find_acknowledged_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which edges the catalog holds after the requests it acknowledged."""
    edges = lineage_edges(plan_facts(read_table(spark, tables_dir, "plan_log")))
    return graph.acknowledged_graph(read_table(spark, tables_dir, "edge_store"), edges, read_table(spark, tables_dir, "delivery_log"))


def build_repair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the requests that bring the catalog's graph back in line with the plan log; read them back.

    Files follow the order of sending: removals come before additions for every dataset.
    """
    facts = materialize(plan_facts(read_table(spark, tables_dir, "plan_log")))
    edges, stored = lineage_edges(facts), read_table(spark, tables_dir, "edge_store")
    held = graph.acknowledged_graph(stored, edges, read_table(spark, tables_dir, "delivery_log")).where("present")
    requests = repair_requests(held, graph.refresh_lineage(stored, facts, edges))
    return materialize(requests.repartitionByRange("entity_urn", "step").sortWithinPartitions("entity_urn", "step"), "repair_requests")


def list_edge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which plan to which plan each edge was in the graph."""
    facts = materialize(plan_facts(read_table(spark, tables_dir, "plan_log")))
    return graph.edge_history(read_table(spark, tables_dir, "edge_store"), facts, lineage_edges(facts))


def _last_state(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The last successful write of each dataset, and the edges of these writes."""
    log = read_table(spark, tables_dir, "plan_log")
    facts = materialize(plan_facts(log))
    last = materialize(reruns.last_writes(facts, run_events(log)), "last_writes")
    return last, materialize(reruns.last_edges(facts, last), "last_edges")


def find_outdated_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets with an upstream that was rewritten after their own last successful write."""
    last, edges = _last_state(spark, tables_dir)
    return reruns.outdated_edges(edges, last)


def plan_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which order to rerun the outdated datasets and those that depend on them."""
    last, edges = _last_state(spark, tables_dir)
    outdated = reruns.outdated_edges(edges, last).select(F.col("downstream_urn").alias("urn"))
    return reruns.rerun_order(edges, outdated)


def report_source_freshness(spark: SparkSession, tables_dir: str, source: str = IMPACT_ROOT) -> DataFrame:
    """How recent a state of ``source`` each dataset holds, and when that state was read."""
    log = read_table(spark, tables_dir, "plan_log")
    facts = materialize(plan_facts(log))
    writes = materialize(reruns.successful_writes(facts, run_events(log)), "writes")
    urn = spark.range(1).select(dataset_urn(F.lit(source))).first()[0]
    held = reruns.source_freshness(writes, lineage_edges(facts), urn)
    read_at = log.select(F.col("msg_id").alias("source_msg_id"), F.col("received_at").alias("source_read_at"))
    return held.join(read_at, "source_msg_id").select("entity_urn", "last_msg_id", "source_msg_id", "source_read_at")
