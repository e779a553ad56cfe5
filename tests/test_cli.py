"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from auditline.__main__ import JOBS, main


def test_every_job_has_a_description():
    assert all((fn.__doc__ or "").strip() for fn in JOBS.values())


def test_run_writes_the_result(spark, tiny, scratch_dir):
    assert main(["lineage-edges", "--tables", tiny, "--out", f"{scratch_dir}/edges"]) == 0
    written = spark.read.parquet(f"{scratch_dir}/edges")
    assert written.columns == ["msg_id", "pos", "downstream_urn", "upstream_urn"]
    assert written.count() > 0
