"""Delivery of requests to the metadata catalog, and reports over the receipts.

``publish`` sends request bodies from the executors: requests are partitioned
by entity and sorted by (msg_id, step) so that each entity's removal precedes
its addition, and each partition opens one client. A failed call is recorded
in the receipt, never raised, and is not retried. Task retries can resend a
request, so delivery is at least once; receipts are written once and read
back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditline.functions.time import utc_date

RECEIPT_SCHEMA = (
    "msg_id BIGINT, step INT, entity_urn STRING, status_code INT, response STRING, error STRING"
)

# A transport answers one request body with (status code, response text) or raises.
Transport = Callable[[str], tuple[int, str]]
TransportFactory = Callable[[], Transport]


@dataclass(frozen=True)
class HttpTransport:
    """POSTs each body as UTF-8 JSON with a bearer token; one instance per partition."""

    url: str
    token: str | None = None
    timeout_s: float = 100.0

    def __call__(self) -> Transport:
        import urllib.error
        import urllib.request

        headers = {"Content-Type": "application/json; charset=utf-8"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"

        def send(body: str) -> tuple[int, str]:
            request = urllib.request.Request(self.url, body.encode("utf-8"), headers, method="POST")
            try:
                with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                    return response.status, response.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", "replace")

        return send


def _send_partition(factory: TransportFactory):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = factory()
        for batch in batches:
            codes, responses, errors = [], [], []
            for body in batch["body"]:
                try:
                    code, text = send(body)
                    codes.append(code)
                    responses.append(text)
                    errors.append(None)
                except Exception as exc:
                    codes.append(None)
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "msg_id": batch["msg_id"],
                    "step": batch["step"],
                    "entity_urn": batch["entity_urn"],
                    "status_code": pd.array(codes, dtype="Int32"),
                    "response": responses,
                    "error": errors,
                }
            )

    return run


def _ship_by_value(transport: TransportFactory) -> None:
    """Pickle the sending code and the transport by value, so executors need not import them."""
    import sys

    from pyspark import cloudpickle

    for name in {__name__, type(transport).__module__, getattr(transport, "__module__", None)}:
        module = sys.modules.get(name or "")
        if module is not None and name not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


def publish(requests: DataFrame, transport: TransportFactory, num_partitions: int | None = None) -> DataFrame:
    """Send every request; one receipt per request.

    ``requests`` has msg_id, step, entity_urn and body. The result is lazy:
    write it once (``publish_to``) so that a re-evaluation does not resend.
    """
    _ship_by_value(transport)
    parts = [num_partitions] if num_partitions else []
    ordered = requests.repartition(*parts, "entity_urn").sortWithinPartitions(
        "entity_urn", "msg_id", "step"
    )
    return ordered.select("msg_id", "step", "entity_urn", "body").mapInPandas(
        _send_partition(transport), RECEIPT_SCHEMA
    )


def success(step: Column, status: Column) -> Column:
    """Lineage requests succeed on 200 only; schema proposals on any 2xx code."""
    return F.coalesce(
        F.when(step == 2, status.between(200, 299)).otherwise(status == 200), F.lit(False)
    )


def lineage_outcome(status: Column) -> Column:
    """Outcome of one lineage receipt's status code."""
    return (
        F.when(status.isNull(), F.lit("exception"))
        .when(status == 200, F.lit("ok"))
        .when(status == 500, F.lit("server_error"))
        .otherwise(F.lit("unknown"))
    )


def lineage_outcomes(receipts: DataFrame) -> DataFrame:
    """Lineage receipts (steps 0 and 1) classified as ok, server_error, unknown or exception."""
    return receipts.where(F.col("step").isin(0, 1)).select(
        "msg_id", "step", "entity_urn", "sent_at", "status_code",
        lineage_outcome(F.col("status_code")).alias("outcome"),
    )


def schema_outcomes(receipts: DataFrame) -> DataFrame:
    """Schema receipts (step 2) as ok, failed with its code, or exception with its message."""
    status = F.col("status_code")
    outcome = (
        F.when(status.isNull(), F.lit("exception"))
        .when(status.between(200, 299), F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    detail = (
        F.when(status.isNull(), F.col("error"))
        .when(status.between(200, 299), F.lit(None).cast("string"))
        .otherwise(status.cast("string"))
    )
    return receipts.where(F.col("step") == 2).select(
        "msg_id", "entity_urn", "sent_at", outcome.alias("outcome"), detail.alias("detail")
    )


RECEIPT_COLUMNS = ("msg_id", "step", "entity_urn", "status_code", "response", "error", "sent_at")


def latest_receipts(log: DataFrame) -> DataFrame:
    """Per (msg_id, step): the last attempt's columns and the number of distinct attempts.

    Exact repeated rows count once; after removing them, rows of one request
    differ in sent_at, so attempts are counted as rows.
    """
    unique = log.select(*RECEIPT_COLUMNS).distinct()
    return (
        unique.groupBy("msg_id", "step")
        .agg(
            F.max_by(F.struct(*RECEIPT_COLUMNS), F.col("sent_at")).alias("w"),
            F.count(F.lit(1)).alias("n_attempts"),
        )
        .select(*[F.col(f"w.{c}").alias(c) for c in RECEIPT_COLUMNS], "n_attempts")
    )


def retry_queue(log: DataFrame) -> DataFrame:
    """Requests whose latest attempt did not succeed."""
    latest = latest_receipts(log)
    return latest.where(~success(F.col("step"), F.col("status_code"))).select(
        "msg_id", "step", "entity_urn",
        F.col("status_code").alias("last_status"),
        F.col("error").alias("last_error"),
        F.col("sent_at").alias("last_sent_at"),
        "n_attempts",
    )


def daily_rates(log: DataFrame) -> DataFrame:
    """Per UTC day and step: attempts, successes, exceptions and success ratio."""
    unique = log.select(*RECEIPT_COLUMNS).distinct()
    return (
        unique.groupBy(utc_date(F.col("sent_at")).alias("day"), "step")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_if(success(F.col("step"), F.col("status_code"))).alias("n_ok"),
            F.count_if(F.col("status_code").isNull()).alias("n_exception"),
        )
        .withColumn("ok_ratio", F.col("n_ok") / F.col("n_attempts"))
    )


def unacknowledged(targets: DataFrame, log: DataFrame) -> DataFrame:
    """Plans with a lineage target whose edge addition (step 1) was never answered with 200.

    Columns: msg_id, entity_urn and n_attempts (distinct attempts of the
    addition, 0 if never sent).
    """
    additions = log.where(F.col("step") == 1).groupBy("msg_id").agg(
        F.count_distinct("sent_at").alias("n_attempts"),
        F.coalesce(F.max(F.col("status_code") == 200), F.lit(False)).alias("acknowledged"),
    )
    return (
        targets.join(additions, "msg_id", "left")
        .where(~F.coalesce("acknowledged", F.lit(False)))
        .select("msg_id", "entity_urn", F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"))
    )
