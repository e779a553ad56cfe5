"""Which datasets are older than what they were built from, and in which order to rebuild them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditline.operators.graph import reachable_from, strong_groups
from auditline.operators.lineage import EDGE_COLUMNS, lineage_edges
from auditline.operators.numbering import running_total, surrogate_key
from auditline.operators.sequence import latest_before
from auditline.session import materialize


def successful_writes(facts: DataFrame, events: DataFrame) -> DataFrame:
    """entity_urn and msg_id of every plan with a target that ran without an error.

    Of plans delivered several times, the first delivery counts. Run events may arrive at any time.
    """
    plans = facts.where("entity_urn IS NOT NULL AND plan_id IS NOT NULL")
    first = plans.groupBy("plan_id").agg(F.min(F.struct("msg_id", "entity_urn")).alias("first"))
    succeeded = events.where("error IS NULL").select("plan_id")
    return first.join(succeeded, "plan_id", "left_semi").select("first.entity_urn", "first.msg_id")


def last_writes(facts: DataFrame, events: DataFrame) -> DataFrame:
    """entity_urn and msg_id of the latest successful write of each dataset."""
    return successful_writes(facts, events).groupBy("entity_urn").agg(F.max("msg_id").alias("msg_id"))


def last_edges(facts: DataFrame, last: DataFrame) -> DataFrame:
    """What each dataset was built from by its last write: its edges, without those to itself."""
    edges = lineage_edges(facts).join(last.select("msg_id"), "msg_id", "left_semi")
    return edges.where("downstream_urn != upstream_urn").select("msg_id", *EDGE_COLUMNS)


def outdated_edges(edges: DataFrame, last: DataFrame) -> DataFrame:
    """Edges whose upstream was written after the downstream dataset, with the message of either write."""
    written = last.select(F.col("entity_urn").alias("upstream_urn"), F.col("msg_id").alias("upstream_msg_id"))
    return edges.join(written, "upstream_urn").where("upstream_msg_id > msg_id").select(
        *EDGE_COLUMNS, F.col("msg_id").alias("downstream_msg_id"), "upstream_msg_id"
    )


def rerun_order(edges: DataFrame, outdated: DataFrame) -> DataFrame:
    """The outdated datasets and all that depend on them, in stages: entity_urn, stage and group_urn.

    ``outdated`` has their ``urn``. Every dataset comes in a later stage than those it is built from.
    Datasets that depend on each other cannot be ordered: they form a group, named after its least URN,
    and share a stage. Stages are found one after the other, so there are as many steps as stages.
    """
    roots = outdated.select("urn").distinct()
    below = reachable_from(edges, roots).select(F.col("impacted_urn").alias("urn"))
    datasets = materialize(roots.union(below).distinct(), "to_rerun")
    inner = edges.select(*EDGE_COLUMNS)
    for side in EDGE_COLUMNS:
        inner = inner.join(datasets.withColumnRenamed("urn", side), side, "left_semi")
    inner = materialize(inner, "rerun_edges")
    grouped = datasets.join(strong_groups(inner), "urn", "left")
    grouped = materialize(grouped.select("urn", F.coalesce("group_urn", "urn").alias("group_urn")), "rerun_groups")
    for side in EDGE_COLUMNS:
        named = grouped.select(F.col("urn").alias(side), F.col("group_urn").alias(f"_{side}"))
        inner = inner.join(named, side).drop(side).withColumnRenamed(f"_{side}", side)
    left = materialize(inner.where("downstream_urn != upstream_urn").distinct(), "group_edges")
    waiting = grouped.select("group_urn").distinct()
    stages = None
    stage = 1
    while not waiting.isEmpty():
        blocked = left.select(F.col("downstream_urn").alias("group_urn")).distinct()
        ready = materialize(waiting.join(blocked, "group_urn", "left_anti").withColumn("stage", F.lit(stage)), "ready")
        stages = ready if stages is None else stages.union(ready)
        waiting = materialize(blocked, "waiting")
        done = ready.select(F.col("group_urn").alias("upstream_urn"))
        left = materialize(left.join(done, "upstream_urn", "left_anti"), "group_edges")
        stage += 1
    if stages is None:
        return grouped.select(F.col("urn").alias("entity_urn"), F.lit(1).alias("stage"), "group_urn")
    return grouped.join(stages, "group_urn").select(F.col("urn").alias("entity_urn"), "stage", "group_urn")


def write_inputs(writes: DataFrame, edges: DataFrame, fresh: DataFrame) -> DataFrame:
    """Which earlier writes' data each write took over: msg_id and read_msg_id.

    A write reads what the latest earlier write of each upstream dataset left there. Those in ``fresh``
    (``msg_id``) are left out as readers.

    A table that is built from itself again and again makes a chain as long as its past. To cross
    it in few steps, each of its writes is also linked with those 2, 4, 8 and so on before it.
    """
    asked = edges.join(fresh, "msg_id", "left_anti").select(
        F.col("upstream_urn").alias("entity_urn"), (F.col("msg_id") - 1).alias("msg_id"), F.col("downstream_urn").alias("reader")
    )
    found = latest_before(asked, writes, "entity_urn", "msg_id", [], "read").where("read IS NOT NULL")
    links = materialize(found.select((F.col("msg_id") + 1).alias("msg_id"), F.col("read.msg_id").alias("read_msg_id"), (F.col("entity_urn") == F.col("reader")).alias("own")), "inputs")
    chained = writes.join(links.where("own").select("msg_id", F.lit(0).alias("starts")), "msg_id", "left").fillna(1, ["starts"])
    order = ["entity_urn", "msg_id"]
    placed = materialize(surrogate_key(running_total(chained, order, "starts", "chain"), order, "n"), "chains")
    back = placed.join(placed.where("starts = 1").select("chain", F.col("n").alias("first")), "chain").where("n - first > 1")
    jumps = back.select("msg_id", F.explode(F.expr("transform(sequence(1, CAST(floor(log2(n - first)) AS INT)), i -> n - shiftleft(1L, i))")).alias("n"))
    return links.select("msg_id", "read_msg_id").union(
        jumps.join(placed.select("n", F.col("msg_id").alias("read_msg_id")), "n").select("msg_id", "read_msg_id")
    )


def source_freshness(writes: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """How recent a state of ``source`` each dataset holds: entity_urn, last_msg_id and source_msg_id.

    ``writes`` are the successful writes and ``edges`` those of all plans. ``source_msg_id`` is the latest
    write that read the source itself and whose data came into the dataset's last write, through any
    number of datasets. Datasets that hold nothing of the source are left out.

    Each step hands on only marks later than those a write had, so there are as many steps as the
    freshest data took from dataset to dataset, and never more than one row for each write and step.
    """
    own = materialize(edges.join(writes.select("msg_id"), "msg_id", "left_semi").select("msg_id", *EDGE_COLUMNS), "write_edges")
    fresh = own.where(F.col("upstream_urn") == source).select("msg_id").distinct()
    inputs = materialize(write_inputs(writes, own, fresh), "write_inputs")
    marks = moved = materialize(fresh.withColumn("mark", F.col("msg_id")), "marks")
    while not moved.isEmpty():
        handed = inputs.join(moved.withColumnRenamed("msg_id", "read_msg_id"), "read_msg_id").groupBy("msg_id").agg(F.max("mark").alias("mark"))
        known = marks.withColumnRenamed("mark", "known")
        moved = materialize(handed.join(known, "msg_id", "left").where("known IS NULL OR mark > known").select("msg_id", "mark"), "moved")
        marks = materialize(marks.union(moved).groupBy("msg_id").agg(F.max("mark").alias("mark")), "marks")
    last = writes.groupBy("entity_urn").agg(F.max("msg_id").alias("msg_id"))
    return last.join(marks, "msg_id").select("entity_urn", F.col("msg_id").alias("last_msg_id"), F.col("mark").alias("source_msg_id"))
