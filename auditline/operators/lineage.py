"""Table-level lineage from parsed plans: targets, sources, edges, edge text, requests.

Everything here is row-local: a plan's edges depend on that plan alone, so
these operators never shuffle and scale with the number of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditline.functions.text import dataset_urn, edge_item, graphql_envelope, lineage_mutation
from auditline.operators.plans import read_source

EDGE_COLUMNS = ("downstream_urn", "upstream_urn")


def positions(array, pos: str, value: str):
    """(pos, value) generator for an array column, for use with ``select`` then ``dropped_empty``.

    The outer form keeps the optimizer from adding a filter that would
    compute the array a second time; ``dropped_empty`` removes the null row
    an empty or null array yields.
    """
    return F.posexplode_outer(array).alias(pos, value)


def dropped_empty(df: DataFrame, pos: str = "pos") -> DataFrame:
    return df.where(F.col(pos).isNotNull())


def write_target(facts: DataFrame) -> DataFrame:
    """msg_id, target (``db.table``) and entity_urn of every plan that names an accepted target."""
    return facts.where(F.col("target").isNotNull()).select("msg_id", "target", "entity_urn")


def read_sources(parsed: DataFrame) -> DataFrame:
    """One row per read of every valid plan: msg_id, pos (index in reads), source or null."""
    return parsed.where(F.col("valid")).select(
        "msg_id", F.posexplode(F.col("plan.operations.reads")).alias("pos", "read")
    ).select("msg_id", "pos", read_source(F.col("read")).alias("source"))


def distinct_source_rows(facts: DataFrame) -> DataFrame:
    """One row per valid plan and distinct named source: msg_id, pos (0.. gapless), source."""
    return dropped_empty(facts.where(F.col("valid")).select("msg_id", positions(F.col("sources"), "pos", "source")))


def lineage_edges(facts: DataFrame) -> DataFrame:
    """Edges target -> each distinct source, per plan with a target; self-edges stay."""
    exploded = facts.where(F.col("target").isNotNull()).select(
        "msg_id", positions(F.col("sources"), "pos", "source"), "entity_urn"
    )
    return dropped_empty(exploded).select(
        "msg_id",
        "pos",
        F.col("entity_urn").alias("downstream_urn"),
        dataset_urn(F.col("source")).alias("upstream_urn"),
    )


def edge_list(facts: DataFrame) -> DataFrame:
    """msg_id, entity_urn, edge_text: a plan's edge items joined by commas; '' without edges."""
    urn = F.col("entity_urn")
    items = F.transform(F.col("sources"), lambda s: edge_item(urn, dataset_urn(s)))
    return facts.where(F.col("target").isNotNull()).select(
        "msg_id", "entity_urn", F.coalesce(F.array_join(items, ","), F.lit("")).alias("edge_text")
    )


def lineage_requests(edge_lists: DataFrame) -> DataFrame:
    """Two requests per plan: step 0 removes, step 1 adds; both carry the plan's new edges."""
    steps = edge_lists.select(
        "msg_id", "entity_urn", "edge_text", F.explode(F.array(F.lit(0), F.lit(1))).alias("step")
    )
    return steps.select(
        "msg_id",
        "step",
        "entity_urn",
        graphql_envelope(lineage_mutation(F.col("edge_text"), F.col("step"))).alias("body"),
    )


def remove_requests(edge_lists: DataFrame) -> DataFrame:
    """The edge-removal request of each plan (step 0)."""
    return lineage_requests(edge_lists).where(F.col("step") == 0)


def add_requests(edge_lists: DataFrame) -> DataFrame:
    """The edge-addition request of each plan (step 1)."""
    return lineage_requests(edge_lists).where(F.col("step") == 1)


def repair_requests(held: DataFrame, due: DataFrame) -> DataFrame:
    """The requests that turn the graph ``held`` into the graph ``due``: entity_urn, step, n_edges and body.

    Per downstream dataset, step 0 removes the edges it should not have and step 1 adds those it
    lacks, in the order of their upstream URN. Datasets without a difference give no request.
    """
    sides = held.select(*EDGE_COLUMNS, F.lit(0).alias("step")).union(due.select(*EDGE_COLUMNS, F.lit(1).alias("step")))
    single = sides.groupBy(*EDGE_COLUMNS).agg(F.min("step").alias("step"), F.max("step").alias("other")).where("step = other")
    grouped = single.groupBy(F.col("downstream_urn").alias("entity_urn"), "step").agg(F.array_sort(F.collect_list("upstream_urn")).alias("upstream"))
    items = F.transform("upstream", lambda u: edge_item(F.col("entity_urn"), u))
    return grouped.select(
        "entity_urn", "step", F.size("upstream").cast("long").alias("n_edges"),
        graphql_envelope(lineage_mutation(F.array_join(items, ","), F.col("step"))).alias("body"),
    )


def ordered_for_delivery(requests: DataFrame) -> DataFrame:
    """Lay requests out in (entity_urn, msg_id, step) order across and within files.

    Range partitioning keeps the global order while splitting an entity with
    many requests over several files, so removal precedes addition for every
    entity when the table is read in file order.
    """
    keys = ["entity_urn", "msg_id", "step"]
    return requests.repartitionByRange(*keys).sortWithinPartitions(*keys)


def plan_rejects(facts: DataFrame) -> DataFrame:
    """msg_id and the first reject reason of every faulty plan message."""
    return facts.where(F.col("reason").isNotNull()).select("msg_id", "reason")
