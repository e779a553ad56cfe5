"""Publishing with a fake transport, and receipt classification."""

from __future__ import annotations

import datetime as dt

from auditline.operators import delivery
from auditline.plans.delivery_jobs import publish_to


class FakeCatalog:
    """Made-up catalog answers: by msg_id % 5, 200, 201, 401, 500 or an exception."""

    def __call__(self):
        def send(body):
            key = int(body.split("|", 1)[0]) % 5
            if key == 4:
                raise TimeoutError("no answer")
            return {0: 200, 1: 201, 2: 401, 3: 500}[key], "{}"

        return send


def _requests(spark):
    rows = []
    for msg_id in range(10):
        entity = f"e{msg_id % 3}"
        for step in (0, 1):
            rows.append((msg_id, step, entity, f"{msg_id}|step{step}"))
    return spark.createDataFrame(rows, "msg_id BIGINT, step INT, entity_urn STRING, body STRING")


def test_one_receipt_per_request_and_errors_recorded(spark, scratch_dir):
    receipts = publish_to(_requests(spark), FakeCatalog(), f"{scratch_dir}/receipts").collect()
    assert len(receipts) == 20
    by_msg = {(r.msg_id, r.step): r for r in receipts}
    assert by_msg[(4, 0)].status_code is None and "TimeoutError" in by_msg[(4, 0)].error
    assert by_msg[(5, 1)].status_code == 200 and by_msg[(3, 0)].status_code == 500


def test_each_entity_is_sent_in_msg_then_step_order(spark):
    class Recorder:
        def __call__(self):
            return lambda body: (200, "")

    # Receipts come back in sending order within each partition.
    receipts = delivery.publish(_requests(spark), Recorder(), num_partitions=2).collect()
    seen = {}
    for r in receipts:
        seen.setdefault(r.entity_urn, []).append((r.msg_id, r.step))
    for entity, order in seen.items():
        assert order == sorted(order), entity


def test_outcome_classification(spark):
    now = dt.datetime(2025, 1, 1)
    rows = [(i, step, "e", code, None, "boom" if code is None else None, now)
            for i, code in enumerate([200, 201, 401, 500, None]) for step in (1, 2)]
    log = spark.createDataFrame(rows, "msg_id BIGINT, step INT, entity_urn STRING, status_code INT, "
                                      "response STRING, error STRING, sent_at TIMESTAMP")
    lineage = {r.msg_id: r.outcome for r in delivery.lineage_outcomes(log).collect()}
    assert lineage == {0: "ok", 1: "unknown", 2: "unknown", 3: "server_error", 4: "exception"}
    schema = {r.msg_id: (r.outcome, r.detail) for r in delivery.schema_outcomes(log).collect()}
    assert schema == {0: ("ok", None), 1: ("ok", None), 2: ("failed", "401"),
                      3: ("failed", "500"), 4: ("exception", "boom")}
