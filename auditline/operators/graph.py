"""The stored lineage graph: set operations, refreshes from plans and traversals.

A graph is a DataFrame of ``(downstream_urn, upstream_urn)`` pairs; an edge
points from a dataset to one it reads. URNs always compare verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditline.operators.lineage import EDGE_COLUMNS
from auditline.operators.numbering import running_total, surrogate_key
from auditline.session import materialize, new_workspace

REFRESH_MODES = ("replace", "accumulate")


def edge_set(edges: DataFrame) -> DataFrame:
    """Distinct pairs of any edge table."""
    return edges.select(*EDGE_COLUMNS).distinct()


def declared_edges_with(declared: DataFrame, action: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs declared with ``action`` (case-insensitive) and a non-null upstream URN."""
    return declared.where(
        (F.lower(F.col("action")) == action) & F.col("upstream_urn").isNotNull()
    ).select(*keep, *EDGE_COLUMNS)


def add_edges(graph: DataFrame, new: DataFrame) -> DataFrame:
    """The graph united with new edges, as a set; adding twice equals adding once."""
    return graph.select(*EDGE_COLUMNS).unionByName(new.select(*EDGE_COLUMNS)).distinct()


def remove_edges(graph: DataFrame, old: DataFrame) -> DataFrame:
    """The graph without the listed edges; absent ones are ignored."""
    return edge_set(graph).join(edge_set(old), list(EDGE_COLUMNS), "left_anti")


def declared_edge_sync(graph: DataFrame, declared: DataFrame) -> DataFrame:
    """Apply additions and withdrawals; per pair the latest declaration (largest decl_id) decides."""
    latest = (
        declared.where(F.col("upstream_urn").isNotNull())
        .groupBy(*EDGE_COLUMNS)
        .agg(F.max_by(F.lower(F.col("action")), F.col("decl_id")).alias("action"))
    )
    added = latest.where(F.col("action") == "add").select(*EDGE_COLUMNS)
    decided = latest.select(*EDGE_COLUMNS)
    untouched = edge_set(graph).join(decided, list(EDGE_COLUMNS), "left_anti")
    return untouched.unionByName(added).distinct()


def acknowledged_graph(graph: DataFrame, edges: DataFrame, receipts: DataFrame) -> DataFrame:
    """The graph a catalog holds after the requests it acknowledged: both URNs, present and last_msg_id.

    Each plan has a request to remove its edges (step 0) and one to add them (step 1). A receipt
    with status 200 applies its request at ``sent_at``; ties go by message, then step. One row for
    each edge of the graph or of an applied request; ``last_msg_id`` is the plan of the last one.

    No edge's past is replayed. All requests of a plan name the same edges, so only its last receipt
    matters, and of an edge's plans only the last one.
    """
    applied = receipts.where("status_code = 200 AND step IN (0, 1)").groupBy("msg_id").agg(F.max(F.struct("sent_at", "step")).alias("at"))
    named = edges.select("msg_id", *EDGE_COLUMNS).join(applied, "msg_id")
    named = named.select(*EDGE_COLUMNS, F.struct("at.sent_at", "msg_id", "at.step").alias("last"))
    # a stored edge counts as added before all requests: null comes first
    stored = graph.select(*EDGE_COLUMNS, F.expr("CAST((NULL, NULL, 1) AS STRUCT<sent_at: TIMESTAMP, msg_id: BIGINT, step: INT>)").alias("last"))
    return named.union(stored).groupBy(*EDGE_COLUMNS).agg(F.max("last").alias("last")).select(
        *EDGE_COLUMNS, (F.col("last.step") == 1).alias("present"), F.col("last.msg_id").alias("last_msg_id")
    )


def edge_history(graph: DataFrame, facts: DataFrame, edges: DataFrame) -> DataFrame:
    """Each unbroken stretch in which the graph held an edge: both URNs, from_msg_id and to_msg_id.

    The graph changes by the ``replace`` rule of ``refresh_lineage``. Null stands for the start graph
    and for edges never removed.

    The clean plans of a target part its past into spans, which one running count over all plans
    numbers without gaps. An edge named in a span holds until its end, and on into the next if the plan
    that opens it names the edge too. Beginnings and ends of stretches are found by equality
    joins on edge and span, then numbered in the same order to bring them together, so neither a
    much written target nor a much named edge is handled by one task.
    """
    plans = facts.where("entity_urn IS NOT NULL AND (reason IS NULL OR reason = 'unnamed_source')")
    plans = plans.select("entity_urn", "msg_id", F.col("reason").isNull().cast("int").alias("clean"))
    spans = materialize(running_total(plans, ["entity_urn", "msg_id"], "clean", "span"), "spans")
    before = spans.groupBy(F.col("entity_urn").alias("downstream_urn")).agg(F.min(F.col("span") - F.col("clean")).alias("span"))
    stored = edge_set(graph).join(before, "downstream_urn", "left").select(
        *EDGE_COLUMNS, F.coalesce("span", F.lit(-1)).alias("span"), F.lit(0).alias("clean"), F.lit(None).cast("long").alias("msg_id")
    )
    named = edges.join(spans.drop("entity_urn"), "msg_id").select(*EDGE_COLUMNS, "span", "clean", "msg_id")
    first = F.min(F.struct("msg_id", "clean")).alias("first")  # null first: the start graph
    held = named.union(stored).groupBy(*EDGE_COLUMNS, "span").agg(first)
    held = materialize(held.select(*EDGE_COLUMNS, "span", F.col("first.clean").alias("clean"), F.col("first.msg_id").alias("from_msg_id")), "held")
    key = [*EDGE_COLUMNS, "span"]
    earlier = held.select(*EDGE_COLUMNS, (F.col("span") + 1).alias("span"), F.lit(1).alias("clean"))
    later = held.where("clean = 1").select(*EDGE_COLUMNS, (F.col("span") - 1).alias("span"))
    begins = surrogate_key(held.join(earlier, [*key, "clean"], "left_anti").select(*key, "from_msg_id"), key, "_n")
    ends = surrogate_key(held.join(later, key, "left_anti").select(*key), key, "_n")
    closing = spans.where("clean = 1").select(
        F.col("entity_urn").alias("downstream_urn"), (F.col("span") - 1).alias("span"), F.col("msg_id").alias("to_msg_id")
    )
    ended = ends.join(closing, ["downstream_urn", "span"], "left").select("_n", "to_msg_id")
    return begins.join(ended, "_n").select(*EDGE_COLUMNS, "from_msg_id", "to_msg_id")


def refresh_lineage(
    graph: DataFrame, facts: DataFrame, edges: DataFrame, mode: str = "replace"
) -> DataFrame:
    """Apply every plan of a log to a graph, in msg_id order per target.

    ``accumulate`` unites the graph with every plan edge. ``replace`` lets a
    clean plan (target, no reject) set its target's edges to its own, while a
    plan rejected only for an unnamed read adds its named edges; other plans
    change nothing and targets the log never writes keep their edges.

    Rather than replaying plans one by one, the final state is computed
    directly: for each target the latest clean plan M wins, plus partial
    plans after M (or all of them, and the stored edges, when the target has
    no clean plan). Plans and edges are matched by msg_id, which spreads
    evenly. Plans with an unnamed read are matched by target; they are narrow
    rows, and adaptive execution can split a target with many of them.
    """
    if mode not in REFRESH_MODES:
        raise ValueError(f"mode must be one of {REFRESH_MODES}, got {mode!r}")
    stored = edge_set(graph)
    if mode == "accumulate":
        return stored.unionByName(edges.select(*EDGE_COLUMNS)).distinct()

    with_target = facts.where(F.col("target").isNotNull())
    clean = with_target.where(F.col("reason").isNull())
    partial = with_target.where(F.col("reason") == "unnamed_source")
    latest_clean = clean.groupBy("entity_urn").agg(F.max("msg_id").alias("latest_msg_id"))
    kept_partial = (
        partial.select("msg_id", "entity_urn")
        .join(latest_clean, "entity_urn", "left")
        .where(F.col("latest_msg_id").isNull() | (F.col("msg_id") > F.col("latest_msg_id")))
        .select("msg_id")
    )
    winning_plans = latest_clean.select(F.col("latest_msg_id").alias("msg_id")).unionByName(
        kept_partial
    )
    plan_edges = edges.join(winning_plans, "msg_id", "left_semi").select(*EDGE_COLUMNS)
    replaced = latest_clean.select(F.col("entity_urn").alias("downstream_urn"))
    stored_kept = stored.join(replaced, "downstream_urn", "left_anti")
    return stored_kept.unionByName(plan_edges).distinct()


def latest_clean_plans(facts: DataFrame) -> DataFrame:
    """entity_urn and latest_msg_id: the largest msg_id of a target's clean plans."""
    return (
        facts.where(F.col("target").isNotNull() & F.col("reason").isNull())
        .groupBy("entity_urn")
        .agg(F.max("msg_id").alias("latest_msg_id"))
    )


def stale_edges(graph: DataFrame, facts: DataFrame, edges: DataFrame) -> DataFrame:
    """Stored edges of a target that its latest clean plan no longer lists."""
    latest = latest_clean_plans(facts)
    latest_edges = edges.join(
        latest.select(F.col("latest_msg_id").alias("msg_id")), "msg_id", "left_semi"
    ).select(*EDGE_COLUMNS)
    candidates = edge_set(graph).join(
        latest.withColumnRenamed("entity_urn", "downstream_urn"), "downstream_urn"
    )
    return candidates.join(latest_edges, list(EDGE_COLUMNS), "left_anti").select(
        *EDGE_COLUMNS, "latest_msg_id"
    )


def lineage_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs in exactly one graph: 'added' when only in ``after``, 'removed' when only in ``before``."""
    sides = before.select(*EDGE_COLUMNS, F.lit(False).alias("new")).unionByName(
        after.select(*EDGE_COLUMNS, F.lit(True).alias("new"))
    )
    held = sides.groupBy(*EDGE_COLUMNS).agg(F.min("new").alias("only_new"), F.max("new").alias("in_new"))
    return held.where(F.col("only_new") == F.col("in_new")).select(
        *EDGE_COLUMNS, F.when(F.col("in_new"), "added").otherwise("removed").alias("change")
    )


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reachable_from(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Breadth-first search from ``roots`` against the edge direction.

    ``edges`` has (downstream_urn, upstream_urn); ``roots`` has ``urn``.
    Returns (impacted_urn, hops): every dataset with a path of one or more
    edges to a root, with the shortest length. A root appears only when it
    lies on a cycle.

    The edge set is written once to the shared folder. Each step joins the
    newly reached datasets with the edges, drops those reached before and
    appends the rest as folder ``hops=<n>``, so earlier steps are never
    rewritten.
    """
    spark = edges.sparkSession
    ws = new_workspace(spark, "reachable")
    graph = _written(edge_set(edges), f"{ws}/graph")
    reached_path = f"{ws}/reached"
    frontier = roots.select(F.col("urn").alias("upstream_urn")).distinct()
    frontier_rows = frontier.count()
    hops = 0
    while frontier_rows:
        step = frontier.join(graph, "upstream_urn").select(
            F.col("downstream_urn").alias("impacted_urn")
        ).distinct()
        if hops:
            step = step.join(spark.read.parquet(reached_path).select("impacted_urn"), "impacted_urn", "left_anti")
        hops += 1
        frontier = _written(step, f"{reached_path}/hops={hops}")
        frontier_rows = frontier.count()
        frontier = frontier.select(F.col("impacted_urn").alias("upstream_urn"))
    if not hops:
        return spark.createDataFrame([], "impacted_urn STRING, hops INT")
    return spark.read.parquet(reached_path).select("impacted_urn", F.col("hops").cast("int"))


def numbered_datasets(graph: DataFrame) -> DataFrame:
    """urn and a number for every dataset of an edge set; a missing name has number 0."""
    urns = graph.select(F.explode(F.array(*EDGE_COLUMNS)).alias("urn")).distinct()
    number = F.when(F.col("urn").isNull(), 0).otherwise(F.col("id")).cast("int")
    return materialize(surrogate_key(urns, ["urn"], "id").select("urn", number.alias("id")), "datasets")


def ancestor_layers(graph: DataFrame, datasets: DataFrame, stride: int = 8) -> DataFrame:
    """Which datasets lie how many edges above each one: dataset, hops and ancestors.

    ``graph`` is an edge set and ``datasets`` numbers its URNs. ``ancestors`` holds the numbers of
    all datasets whose shortest path has ``hops`` edges.

    What lies m + j edges above a dataset lies m edges above one that is j edges above it. So each
    step hands the last layer, m, to all datasets up to ``stride`` edges below, which gives as many
    new layers, and leaves out what a dataset has met nearer by. Earlier layers come in by
    grouping, and no side of the join is broadcast, so nothing that grows with the number of pairs
    is collected on one machine. Each step is appended to the shared folder.
    """
    spark = graph.sparkSession
    path = f"{new_workspace(spark, 'layers')}/layers"
    links = graph
    for side in EDGE_COLUMNS:
        number = datasets.select(F.col("urn").alias("_urn"), F.col("id").alias(f"_{side}"))
        links = links.join(number, F.col(side).eqNullSafe(F.col("_urn"))).drop("_urn")
    first = links.groupBy(F.col("_downstream_urn").alias("dataset")).agg(F.collect_list("_upstream_urn").alias("ancestors"))
    found = _written(first.select("dataset", F.lit(1).alias("hops"), "ancestors"), f"{path}/upto=1")
    last = 1
    while not (top := found.where(F.col("hops") == last)).isEmpty():
        known = spark.read.schema("dataset INT, hops INT, ancestors ARRAY<INT>").parquet(path).select("dataset", "hops", "ancestors")
        steps = range(1, min(last, stride) + 1)
        near = known.where(F.col("hops") <= len(steps)).select(
            F.col("dataset").alias("reader"), F.col("hops").alias("step"), F.explode("ancestors").alias("dataset")
        ).where("dataset != 0")  # paths end at a missing name
        handed = near.join(top.drop("hops").hint("merge"), "dataset").select("reader", F.col("step") + last, "ancestors")
        layers = [F.when(F.col("hops") <= last, F.col("ancestors")), *(F.when(F.col("hops") == last + j, F.col("ancestors")) for j in steps)]
        met = known.union(handed).groupBy("dataset").agg(*(F.flatten(F.collect_list(x)).alias(f"_{j}") for j, x in enumerate(layers)))
        new = [
            F.struct(F.lit(last + j).alias("hops"), F.array_except(f"_{j}", F.concat(*(f"_{i}" for i in range(j)))).alias("ancestors"))
            for j in steps
        ]
        found = met.select("dataset", F.inline(F.array(*new))).where("size(ancestors) > 0")
        last += len(steps)
        found = _written(found, f"{path}/upto={last}")
    return spark.read.schema("dataset INT, hops INT, ancestors ARRAY<INT>").parquet(path).select("dataset", "hops", "ancestors")


def upstream_closure(edges: DataFrame) -> DataFrame:
    """Every dataset's transitive upstream ancestors with the shortest distance.

    A dataset on a cycle is its own ancestor. URNs are looked up again at the end only.
    """
    graph = materialize(edge_set(edges), "graph")
    datasets = numbered_datasets(graph)
    pairs = ancestor_layers(graph, datasets).select("dataset", F.explode("ancestors").alias("ancestor"), "hops")
    for side in ("dataset", "ancestor"):
        pairs = pairs.join(datasets.select(F.col("id").alias(side), F.col("urn").alias(f"{side}_urn")), side)
    return pairs.select("dataset_urn", "ancestor_urn", "hops")


def cyclic_part(edges: DataFrame) -> DataFrame:
    """The edges without those that cannot lie on a cycle, written once.

    Again and again, edges go whose downstream dataset nobody reads or whose upstream dataset nothing writes.
    """
    left, count = edge_set(edges), None
    while True:
        left = materialize(left, "cyclic")
        before, count = count, left.count()
        if count == before:
            return left
        read = left.select(F.col("upstream_urn").alias("downstream_urn"))
        written = left.select(F.col("downstream_urn").alias("upstream_urn"))
        left = left.join(read, "downstream_urn", "left_semi").join(written, "upstream_urn", "left_semi")


def cycles(edges: DataFrame) -> DataFrame:
    """Datasets on a directed cycle (self-edges included) with the shortest cycle length.

    Paths are extended in the cyclic part only.
    """
    graph = cyclic_part(edges)
    datasets = numbered_datasets(graph)
    closed = ancestor_layers(graph, datasets).where("array_contains(ancestors, dataset)")
    return closed.join(datasets.withColumnRenamed("id", "dataset"), "dataset").select(
        F.col("urn").alias("dataset_urn"), F.col("hops").alias("cycle_length")
    )


def strong_groups(edges: DataFrame) -> DataFrame:
    """Datasets that depend on each other, directly or through others: urn and group_urn, the group's least URN.

    Datasets in no such group are left out. Each round labels every dataset of the cyclic part with
    the least one it depends on. A dataset that is its own label heads a group: those with its label
    that it depends on in turn. Groups found leave the graph. No round holds more than one row
    per dataset, while a list of all connected pairs could grow with their square.
    """
    spark = edges.sparkSession
    left = cyclic_part(edges.where("downstream_urn != upstream_urn"))
    groups = spark.createDataFrame([], "urn STRING, group_urn STRING")
    while not left.isEmpty():
        labels = materialize(left.select(F.col("downstream_urn").alias("urn"), F.col("downstream_urn").alias("label")).distinct(), "labels")
        while True:
            above = left.join(labels.withColumnRenamed("urn", "upstream_urn"), "upstream_urn")
            nearer = above.select(F.col("downstream_urn").alias("urn"), "label").union(labels).groupBy("urn").agg(F.min("label").alias("label"))
            changed = materialize(nearer, "labels")
            if changed.join(labels, ["urn", "label"], "left_anti").isEmpty():
                break
            labels = changed
        same = labels
        inner = left
        for side in EDGE_COLUMNS:
            inner = inner.join(same.select(F.col("urn").alias(side), F.col("label").alias(f"_{side}")), side)
        inner = materialize(inner.where("_downstream_urn = _upstream_urn").select(*EDGE_COLUMNS), "same_label")
        found = frontier = materialize(labels.where("urn = label"), "heads")
        while not frontier.isEmpty():
            step = frontier.join(inner.withColumnRenamed("downstream_urn", "urn"), "urn")
            step = step.select(F.col("upstream_urn").alias("urn"), "label").distinct()
            frontier = materialize(step.join(found, ["urn", "label"], "left_anti"), "reached")
            found = found.union(frontier)
        found = materialize(found, "groups")
        groups = groups.union(found.withColumnRenamed("label", "group_urn"))
        for side in EDGE_COLUMNS:
            left = left.join(found.select(F.col("urn").alias(side)), side, "left_anti")
        left = cyclic_part(left)
    return groups


# A well-formed dataset URN: hive platform, a db.table name without spaces, PROD environment.
CANONICAL_URN = r"^urn:li:dataset:\(urn:li:dataPlatform:hive,[^,\s]+\.[^,\s]+,PROD\)$"


def edge_audit(graph: DataFrame, supported: DataFrame) -> DataFrame:
    """Stored edges with their issues: repeated, untrimmed, bad_urn, self_edge, unsupported.

    ``supported`` holds the edges some plan derives. One row per distinct
    stored edge with at least one issue: downstream_urn, upstream_urn,
    n_copies and the list of issues in that order.
    """
    copies = graph.groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    known = edge_set(supported).withColumn("_supported", F.lit(True))
    joined = copies.join(known, list(EDGE_COLUMNS), "left")
    down, up = F.col("downstream_urn"), F.col("upstream_urn")
    checks = [
        ("repeated", F.col("n_copies") > 1),
        ("untrimmed", (down != F.trim(down)) | (up != F.trim(up))),
        ("bad_urn", ~down.rlike(CANONICAL_URN) | ~up.rlike(CANONICAL_URN)),
        ("self_edge", down == up),
        ("unsupported", F.col("_supported").isNull()),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return joined.select(*EDGE_COLUMNS, "n_copies", issues.alias("issues")).where(F.size("issues") > 0)
