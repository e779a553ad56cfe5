"""Session helpers: the shared work folder and session-wide settings."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so they
    survive the loss of any executor. The setting belongs to the deployment;
    this function only reads it and points ``DataFrame.checkpoint`` at it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    jsc = spark.sparkContext._jsc
    if jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/auditline/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set session options for the length of a block, then restore them."""
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet below the shared root and continue from the written copy.

    Used where a job reads the same derived rows several times (for example
    plan facts after the JSON parse, or rows numbered by position), so the
    expensive part runs once, nondeterministic columns are fixed, and a lost
    executor does not replay the work. Unlike ``DataFrame.checkpoint``, the
    input is computed only once.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
