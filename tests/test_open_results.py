"""Queries whose exact rows are open, checked by properties and brute force."""

from __future__ import annotations

from collections import Counter, defaultdict


from auditline.operators.lineage import lineage_edges
from auditline.plans import loads
from auditline.sources.tables import read_table

BUSINESS = [
    "co_id", "co_name", "credit_code", "city", "industry", "reg_capital", "established",
    "tags", "contact", "src_system", "extracted_at", "load_batch",
]


def _key(row, columns):
    return tuple(tuple(v) if isinstance(v, list) else v for v in (row[c] for c in columns))


def _feed_rows(spark, sf001):
    return [r for r in read_table(spark, sf001, "company_feed").collect() if r.co_id is not None]


def test_ods_load_numbers_and_keeps_one_source_row_per_key(spark, sf001):
    result = loads.load_company_store(spark, sf001).collect()
    source = _feed_rows(spark, sf001)
    per_key = defaultdict(set)
    count = Counter(r.co_id for r in source)
    for r in source:
        per_key[r.co_id].add(_key(r, BUSINESS))
    keys = sorted(count)
    at_most = {}
    running = 0
    for k in keys:
        running += count[k]
        at_most[k] = running
    assert sorted(r.co_id for r in result) == keys
    for r in result:
        assert r.uuid == at_most[r.co_id]
        assert _key(r, BUSINESS) in per_key[r.co_id]
        assert (r.status, r.ts, r.partitionpath, r.data_createtime) == (1, 1704067200000, "2024", "2024-01-01 00:00:00")


def test_latest_per_key_picks_a_newest_version(spark, sf001):
    result = loads.latest_feed_versions(spark, sf001).collect()
    newest = {}
    for r in _feed_rows(spark, sf001):
        v = (r.extracted_at, r.load_batch)
        newest[r.co_id] = max(newest.get(r.co_id, v), v)
    assert len(result) == len(newest)
    for r in result:
        assert (r.extracted_at, r.load_batch) == newest[r.co_id]


def test_feed_numbering_is_gapless_and_respects_key_order(spark, sf001):
    result = loads.number_feed_rows(spark, sf001).collect()
    feed = read_table(spark, sf001, "company_feed").collect()
    assert sorted(r.uuid for r in result) == list(range(1, len(feed) + 1))
    order = sorted(result, key=lambda r: r.uuid)
    keys = [(r.co_id is not None, r.co_id or 0) for r in order]
    assert keys == sorted(keys)
    assert Counter(_key(r, BUSINESS) for r in result) == Counter(_key(r, BUSINESS) for r in feed)


def test_incremental_upsert_keeps_the_newer_row_per_key(spark, sf001):
    result = {r.co_id: r for r in loads.upsert_company_store(spark, sf001).collect()}
    stored = {r.co_id: r for r in read_table(spark, sf001, "company_ods").collect()}
    feed_keys = {r.co_id for r in _feed_rows(spark, sf001)}
    assert set(result) == set(stored) | feed_keys
    newest = {}
    for r in _feed_rows(spark, sf001):
        v = (r.extracted_at, r.load_batch)
        newest[r.co_id] = max(newest.get(r.co_id, v), v)
    for co_id, row in result.items():
        if co_id in feed_keys:
            # The merge load is later than every stored load, so the incoming row wins.
            assert row.partitionpath == "2026" and row.ts == 1767312000000
            assert (row.extracted_at, row.load_batch) == newest[co_id]
        else:
            assert row == stored[co_id]


def test_company_profiles_count_filings(spark, sf001):
    result = loads.load_company_profiles(spark, sf001).collect()
    filings = Counter(r.co_id for r in read_table(spark, sf001, "filings").collect() if r.co_id is not None)
    keys = sorted({r.co_id for r in _feed_rows(spark, sf001)})
    assert [r.co_id for r in sorted(result, key=lambda r: r.uuid)] == keys
    assert sorted(r.uuid for r in result) == list(range(1, len(keys) + 1))
    for r in result:
        assert r.n_filings == filings.get(r.co_id, 0)


def test_schema_upsert_and_graph_set_operations_are_idempotent(spark, sf001):
    from auditline.operators import graph, schemas
    from auditline.plans.schema_jobs import log_schema_records

    records = log_schema_records(spark, sf001)
    once = schemas.schema_upsert(read_table(spark, sf001, "schema_store"), records)
    twice = schemas.schema_upsert(once, records)
    assert sorted(once.collect()) == sorted(twice.collect())
    stored = read_table(spark, sf001, "edge_store")
    declared = read_table(spark, sf001, "declared_edges")
    added = graph.add_edges(stored, graph.declared_edges_with(declared, "add"))
    assert sorted(added.collect()) == sorted(graph.add_edges(added, graph.declared_edges_with(declared, "add")).collect())
    removed = graph.remove_edges(stored, graph.declared_edges_with(declared, "remove"))
    assert sorted(removed.collect()) == sorted(
        graph.remove_edges(removed, graph.declared_edges_with(declared, "remove")).collect()
    )
    synced = graph.declared_edge_sync(stored, declared)
    assert sorted(synced.collect()) == sorted(graph.declared_edge_sync(synced, declared).collect())
