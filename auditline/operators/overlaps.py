"""Runs that read a dataset while another run was writing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditline.functions.text import dataset_urn
from auditline.session import materialize

# Share of the runs that are at most as long as a time bucket.
COVERED_SHARE = 0.9


def plan_runs(facts: DataFrame, events: DataFrame, duration_us: Column) -> DataFrame:
    """Each run with a duration: msg_id, start_us, end_us, and the target and sources of its plan.

    Runs end at their timestamp. ``duration_us`` computes a run's length from its event. A plan delivered
    several times counts by its first delivery.
    """
    first = facts.where("valid AND plan_id IS NOT NULL").groupBy("plan_id").agg(F.min("msg_id").alias("plan_msg_id"))
    plans = facts.select(F.col("msg_id").alias("plan_msg_id"), "target", "sources")
    end = F.col("event_ms") * 1000
    runs = events.where("duration_ns IS NOT NULL").select("msg_id", "plan_id", (end - duration_us).alias("start_us"), end.alias("end_us"))
    return runs.join(first, "plan_id").drop("plan_id").join(plans, "plan_msg_id").drop("plan_msg_id")


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Pairs of runs that read and write one dataset at the same time: dataset_urn, reader_msg_id,
    writer_msg_id and overlap_us, the time they share.

    Time is cut into buckets about as long as most runs. Readers and writers meet per dataset and bucket, so
    a much used dataset is spread over as many tasks as there are buckets. A pair that meets in several
    buckets is kept in the one where the later run starts.
    """
    runs = materialize(runs.where("start_us < end_us"), "runs")
    length = runs.agg(F.percentile_approx(F.col("end_us") - F.col("start_us"), COVERED_SHARE)).first()[0]
    width = F.lit(max(length or 1, 1))
    bucket = lambda time: F.floor(time / width)

    def side(datasets: DataFrame, name: str) -> DataFrame:
        spans = F.explode(F.sequence(bucket(F.col("start_us")), bucket(F.col("end_us")))).alias("bucket")
        own = [F.col(c).alias(f"{name}_{c}") for c in ("msg_id", "start_us", "end_us")]
        return datasets.where("dataset IS NOT NULL").select("dataset", spans, *own)

    readers = side(runs.withColumn("dataset", F.explode("sources")), "reader")
    writers = side(runs.withColumn("dataset", F.col("target")), "writer")
    start, end = F.greatest("reader_start_us", "writer_start_us"), F.least("reader_end_us", "writer_end_us")
    meet = (F.col("reader_msg_id") != F.col("writer_msg_id")) & (start < end) & (F.col("bucket") == bucket(start))
    return readers.join(writers, ["dataset", "bucket"]).where(meet).select(
        dataset_urn("dataset").alias("dataset_urn"), "reader_msg_id", "writer_msg_id", (end - start).alias("overlap_us")
    )
