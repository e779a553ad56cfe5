"""Run one job from the command line and write its result.

    spark-submit --py-files auditline.zip -m auditline JOB --tables DIR --out PATH [--format parquet]
    python -m auditline --list

The session comes from the environment (spark-submit or a local default);
``spark.checkpoint.dir`` must name a folder all executors can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from auditline.plans import delivery_jobs, graph_jobs, lineage_jobs, loads, reports, schema_jobs, tracking
from auditline.streaming import feed_upsert, lineage_stream

JOBS = {
    "load-company-store": loads.load_company_store,
    "load-company-profiles": loads.load_company_profiles,
    "load-filings": loads.load_filings,
    "tracked-load": tracking.load_company_store_tracked,
    "upsert-company-store": loads.upsert_company_store,
    "partition-moves": loads.list_partition_moves,
    "change-capture": loads.capture_company_changes,
    "quarantine-feed": loads.quarantine_company_feed,
    "partition-audit": loads.audit_store_partitions,
    "plan-rejects": lineage_jobs.list_plan_rejects,
    "lineage-edges": lineage_jobs.derive_lineage_edges,
    "lineage-requests": lineage_jobs.build_lineage_requests,
    "lineage-job": lineage_jobs.run_lineage_job,
    "declared-edge-sync": lineage_jobs.sync_declared_edges,
    "stale-edges": lineage_jobs.find_stale_edges,
    "lineage-diff": lineage_jobs.diff_replace_refresh,
    "edge-store-audit": lineage_jobs.audit_stored_edges,
    "downstream-impact": graph_jobs.downstream_impact,
    "upstream-closure": graph_jobs.stored_upstream_closure,
    "lineage-cycles": graph_jobs.stored_lineage_cycles,
    "schema-job": schema_jobs.run_schema_job,
    "schema-drift": schema_jobs.detect_schema_drift,
    "schema-store-diff": schema_jobs.compare_with_schema_store,
    "dataset-inventory": reports.list_datasets,
    "duplicate-plans": reports.find_duplicate_plans,
    "app-summary": reports.summarise_apps,
    "daily-rejects": reports.summarise_rejects_daily,
    "late-events": reports.report_late_events,
    "target-runs": reports.report_target_runs,
    "latest-receipts": delivery_jobs.reduce_receipts,
    "retry-queue": delivery_jobs.list_retry_queue,
    "daily-delivery": delivery_jobs.report_daily_delivery,
    "unacknowledged-plans": delivery_jobs.find_unacknowledged_plans,
    "lineage-stream": lineage_stream.stream_lineage_edges,
    "reject-stream": lineage_stream.stream_plan_rejects,
    "target-state-stream": lineage_stream.stream_latest_target_plans,
    "run-window-stream": lineage_stream.stream_run_windows,
    "feed-upsert-stream": feed_upsert.stream_feed_upsert,
}


def main(argv: list[str] | None = None) -> int:
    """Parse arguments and run one job."""
    parser = argparse.ArgumentParser(prog="auditline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the job's result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:24s} {doc[0] if doc else ''}")
        return 0
    if not args.tables or not args.out:
        parser.error("--tables and --out are required to run a job")
    spark = SparkSession.builder.appName(f"auditline {args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
