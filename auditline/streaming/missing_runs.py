"""Plans for which no run event arrives in time, found as the log comes in.

Two readings of the log are joined, its plans and its run events. A plan that has met no event of its
own leaves the state as soon as the log has moved on by the time limit, and is reported then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditline.operators.plans import EVENT_HEADER, PLAN_PREFIX, event_parse, plan_body, plan_parse
from auditline.session import new_workspace
from auditline.sources.tables import stream_table
from auditline.streaming.sinks import run_to_end

TIME_LIMIT = "1 hour"
MISSING_SCHEMA = "msg_id BIGINT, plan_id STRING, received_at TIMESTAMP"


def _of_kind(log: DataFrame, prefix: str) -> DataFrame:
    """Messages that start with ``prefix``, while the log's clock still runs on all messages.

    A condition on the text alone would be moved below the watermark, which then stood still between
    messages of this kind.
    """
    kind: Column = F.when(F.col("received_at").isNotNull(), F.col("data").startswith(prefix))
    return log.where(kind)


def start_missing_run_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
    limit: str = TIME_LIMIT, max_files_per_trigger: int | None = None,
):
    """Append each plan without a run event within ``limit`` before or after it to a Parquet sink.

    Files must arrive in the order of ``received_at``. Kept are the messages of the last ``limit`` only.
    A plan is reported once the log holds any message received later than ``limit`` after it.
    """
    log = stream_table(spark, source_dir, "plan_log", max_files_per_trigger).withWatermark("received_at", "0 seconds")
    plans = plan_parse(plan_body(_of_kind(log, PLAN_PREFIX))).where("valid").select("msg_id", F.col("plan.id").alias("plan_id"), "received_at")
    events = event_parse(_of_kind(log, EVENT_HEADER)).select(F.col("plan_id").alias("run_plan_id"), F.col("received_at").alias("run_received_at"))
    near = F.expr(
        f"plan_id = run_plan_id AND run_received_at >= received_at - INTERVAL {limit} AND run_received_at <= received_at + INTERVAL {limit}"
    )
    missing = plans.join(events, near, "left_outer").where("run_received_at IS NULL").select("msg_id", "plan_id", "received_at")
    return (
        missing.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
        .outputMode("append").trigger(availableNow=True).start()
    )


def stream_missing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the log's files to the end; return the plans reported."""
    ws = new_workspace(spark, "missing_runs")
    run_to_end(start_missing_run_stream(spark, tables_dir, f"{ws}/missing", f"{ws}/checkpoint"))
    return spark.read.schema(MISSING_SCHEMA).parquet(f"{ws}/missing")
