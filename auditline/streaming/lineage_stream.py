"""Lineage, rejects and per-target state derived from the plan log as messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.operators.lineage import lineage_edges, plan_rejects
from auditline.operators.plans import DEFAULT_SINKS, plan_facts, run_events
from auditline.session import materialize, new_workspace
from auditline.sources.tables import stream_table
from auditline.streaming.sinks import merge_updates, read_batches, read_current, run_to_end, write_batch

EDGE_SCHEMA = "msg_id BIGINT, pos INT, downstream_urn STRING, upstream_urn STRING"
REJECT_SCHEMA = "msg_id BIGINT, reason STRING"
TARGET_STATE_SCHEMA = "entity_urn STRING, latest_msg_id BIGINT, n_plans BIGINT"
WINDOW_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, n_runs BIGINT, n_failed BIGINT, max_duration_ns BIGINT"
)

EVENT_WATERMARK = "7 days"
EVENT_WINDOW = "1 hour"


def start_lineage_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    sinks: tuple[str, ...] = DEFAULT_SINKS,
    max_files_per_trigger: int | None = None,
):
    """Derive edges (``out_dir/edges``) and rejects (``out_dir/rejects``) from arriving log files.

    No state spans messages, so arrival order and late files do not change
    the result. Each batch's facts are computed once and both outputs are
    written from them.
    """
    log = stream_table(spark, source_dir, "plan_log", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        facts = materialize(plan_facts(batch, sinks), "plan_facts")
        write_batch(lineage_edges(facts), f"{out_dir}/edges", batch_id)
        write_batch(plan_rejects(facts), f"{out_dir}/rejects", batch_id)

    return (
        log.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_lineage_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the edge stream over the log's files to the end; return the edges written."""
    ws = new_workspace(spark, "lineage_stream")
    run_to_end(start_lineage_stream(spark, tables_dir, f"{ws}/out", f"{ws}/checkpoint"))
    return read_batches(spark, f"{ws}/out/edges", EDGE_SCHEMA)


def start_reject_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Append faulty plan messages to a Parquet quarantine sink (exactly once per message)."""
    log = stream_table(spark, source_dir, "plan_log", max_files_per_trigger)
    return (
        plan_rejects(plan_facts(log))
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_plan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reject stream over the log's files to the end; return the quarantine sink."""
    ws = new_workspace(spark, "reject_stream")
    run_to_end(start_reject_stream(spark, tables_dir, f"{ws}/rejects", f"{ws}/checkpoint"))
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{ws}/rejects")


def start_target_state_stream(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Keep, per target URN, the latest plan msg_id and the plan count, in update mode.

    The aggregation state lives in the checkpoint; each batch's changed rows
    are merged into the versioned table in ``state_dir`` (``read_current``).
    """
    facts = plan_facts(stream_table(spark, source_dir, "plan_log", max_files_per_trigger))
    state = (
        facts.where(F.col("entity_urn").isNotNull())
        .groupBy("entity_urn")
        .agg(F.max("msg_id").alias("latest_msg_id"), F.count(F.lit(1)).alias("n_plans"))
    )
    return (
        state.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: merge_updates(batch, state_dir, ["entity_urn"], batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_latest_target_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-target state stream to the end; return the current state table."""
    ws = new_workspace(spark, "target_state")
    run_to_end(start_target_state_stream(spark, tables_dir, f"{ws}/state", f"{ws}/checkpoint"))
    return read_current(spark, f"{ws}/state", TARGET_STATE_SCHEMA)


def start_run_window_stream(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
    watermark: str = EVENT_WATERMARK, window: str = EVENT_WINDOW,
    max_files_per_trigger: int | None = None,
):
    """Hourly runs, failures and longest run per event-time window, with a watermark.

    Windows more than ``watermark`` behind the latest event time leave the
    aggregation state; updated windows are merged into the versioned table in
    ``state_dir`` (``read_current``), where finished windows stay.
    """
    events = run_events(stream_table(spark, source_dir, "plan_log", max_files_per_trigger))
    counts = (
        events.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count("error").alias("n_failed"),
            F.max("duration_ns").alias("max_duration_ns"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_runs", "n_failed", "max_duration_ns",
        )
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: merge_updates(batch, state_dir, ["window_start"], batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_run_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly run-window stream to the end; return the current windows."""
    ws = new_workspace(spark, "run_windows")
    run_to_end(start_run_window_stream(spark, tables_dir, f"{ws}/state", f"{ws}/checkpoint"))
    return read_current(spark, f"{ws}/state", WINDOW_SCHEMA)
