"""Plan log messages: filtering, header removal and typed parsing.

The agent pushes text messages: a header such as
``ExecutionPlan (apiVersion: 1.2):`` followed by JSON. Plan bodies are parsed
once, with an explicit schema holding every field the lineage and schema jobs
read, plus a corrupt-record field that flags bodies which are not JSON objects
of that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditline.functions.text import dataset_urn

# Message kinds and the header whose every occurrence is stripped from plans.
PLAN_PREFIX = "ExecutionPlan"
PLAN_HEADER = "ExecutionPlan (apiVersion: 1.2):"
EVENT_HEADER = "ExecutionEvent (apiVersion: 1.2):"

# Sink options that name the target table of a hudi write.
TARGET_DB_KEY = "hoodie.datasource.hive_sync.database"
TARGET_TABLE_KEY = "hoodie.datasource.hive_sync.table"
DEFAULT_SINKS = ("hudi",)

CORRUPT_FIELD = "_corrupt"

# The fields of a plan document that are read, in their documented shapes.
# ``childRefs`` is read as text: a JSON list keeps its JSON text.
PLAN_SCHEMA_DDL = (
    "id STRING, name STRING, "
    "operations STRUCT<"
    "write: STRUCT<extra: STRUCT<destinationType: STRING>, params: MAP<STRING, STRING>>, "
    "reads: ARRAY<STRUCT<params: STRUCT<`table`: STRUCT<"
    "identifier: STRUCT<database: STRING, `table`: STRING>>>>>>, "
    "attributes ARRAY<STRUCT<id: STRING, name: STRING, dataType: STRING, childRefs: STRING>>, "
    "extraInfo STRUCT<appName: STRING, dataTypes: ARRAY<STRUCT<id: STRING, name: STRING>>>"
)

# Run events: ``ExecutionEvent`` header followed by a flat JSON object.
EVENT_SCHEMA_DDL = "planId STRING, timestamp BIGINT, durationNs BIGINT, error STRING"

REJECT_REASONS = ("bad_json", "unsupported_sink", "missing_target", "missing_reads", "unnamed_source")

_JSON_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def parse_strictly(text: Column, fields: str) -> Column:
    """Parse one JSON object; ``parsed_value`` and ``parsed_intact`` read the result.

    The parser stops at the end of the first object, and text after it can close whatever the
    object is put into. So the text is put into a list inside an outer object with an end mark:
    only a text that is one object leaves a list of one, the mark, and no other members.
    """
    outer = F.concat(F.lit('{"value":['), text, F.lit('],"end":0}'))
    return F.struct(
        F.from_json(outer, f"value ARRAY<STRUCT<{fields}>>, end INT, {CORRUPT_FIELD} STRING", _JSON_OPTIONS).alias("outer"),
        F.size(F.json_object_keys(outer)).alias("members"),
    )


def parsed_value(parsed: Column) -> Column:
    """The object that ``parse_strictly`` read; null if there is none."""
    return F.get(parsed["outer"]["value"], F.lit(0))


def parsed_intact(parsed: Column) -> Column:
    """Whether ``parse_strictly`` found one object of the given shape and nothing else."""
    outer = parsed["outer"]
    whole = (F.size(outer["value"]) == 1) & (outer["end"] == 0) & (parsed["members"] == 2)
    return F.coalesce(whole & parsed_value(parsed).isNotNull() & outer[CORRUPT_FIELD].isNull(), F.lit(False))


def plan_filter(log: DataFrame) -> DataFrame:
    """Messages whose text starts with ``ExecutionPlan``: case-sensitive, untrimmed; null drops."""
    return log.where(F.col("data").startswith(PLAN_PREFIX))


def plan_body(plans: DataFrame) -> DataFrame:
    """Replace ``data`` by ``body``: every occurrence of the 1.2 header removed."""
    return plans.withColumn("body", F.replace(F.col("data"), F.lit(PLAN_HEADER), F.lit(""))).drop(
        "data"
    )


def plan_parse(bodies: DataFrame, fields: str = PLAN_SCHEMA_DDL) -> DataFrame:
    """Add ``plan`` (the typed document, with the given fields) and ``valid``.

    A body is valid when it is a JSON object whose read fields have their
    documented shapes. The document is parsed inside a one-element
    ``explode`` so that later filters and projections reuse one parse instead
    of copying the parser into every expression.
    """
    parsed = bodies.select(
        "*",
        F.explode(F.array(parse_strictly(F.col("body"), fields))).alias("_parsed"),
    )
    found = F.col("_parsed")
    return parsed.withColumns({"plan": parsed_value(found), "valid": parsed_intact(found)}).drop("_parsed")


def parsed_plans(log: DataFrame, fields: str = PLAN_SCHEMA_DDL) -> DataFrame:
    """Plan messages of a log with ``body``, ``plan`` and ``valid``; other columns kept."""
    return plan_parse(plan_body(plan_filter(log)), fields)


def plan_target(plan: Column, sinks: tuple[str, ...] = DEFAULT_SINKS) -> Column:
    """``db.table`` from the sink's sync options when the sink kind is accepted; else null."""
    write = plan["operations"]["write"]
    params = write["params"]
    name = F.concat(
        F.try_element_at(params, F.lit(TARGET_DB_KEY)),
        F.lit("."),
        F.try_element_at(params, F.lit(TARGET_TABLE_KEY)),
    )
    return F.when(write["extra"]["destinationType"].isin(*sinks), name)


def read_source(read: Column) -> Column:
    """``database.table`` of one read; null when either part is missing."""
    ident = read["params"]["table"]["identifier"]
    return F.concat(ident["database"], F.lit("."), ident["table"])


def distinct_sources(plan: Column) -> Column:
    """Named sources without repeats (exact comparison), in order of first appearance."""
    names = F.transform(plan["operations"]["reads"], read_source)
    return F.array_distinct(F.filter(names, lambda s: s.isNotNull()))


def reject_reason(plan: Column, valid: Column, target: Column, sinks=DEFAULT_SINKS) -> Column:
    """First reason a plan cannot give complete lineage, or null."""
    reads = plan["operations"]["reads"]
    sink = plan["operations"]["write"]["extra"]["destinationType"]
    return (
        F.when(~valid, F.lit("bad_json"))
        .when(~F.coalesce(sink.isin(*sinks), F.lit(False)), F.lit("unsupported_sink"))
        .when(target.isNull(), F.lit("missing_target"))
        .when(reads.isNull(), F.lit("missing_reads"))
        .when(F.exists(reads, lambda r: read_source(r).isNull()), F.lit("unnamed_source"))
    )


def plan_facts(log: DataFrame, sinks: tuple[str, ...] = DEFAULT_SINKS) -> DataFrame:
    """One row per plan message with what the lineage jobs need.

    Columns: msg_id, received_at, valid, plan_id, app_name, target,
    entity_urn, sources (distinct, first-seen order; null for invalid plans)
    and reason (reject reason or null).
    """
    parsed = parsed_plans(log)
    plan = F.col("plan")
    target = F.when(F.col("valid"), plan_target(plan, sinks))
    return parsed.select(
        "msg_id",
        "received_at",
        "valid",
        F.when(F.col("valid"), plan["id"]).alias("plan_id"),
        F.when(F.col("valid"), plan["extraInfo"]["appName"]).alias("app_name"),
        target.alias("target"),
        dataset_urn(target).alias("entity_urn"),
        F.when(F.col("valid"), distinct_sources(plan)).alias("sources"),
        reject_reason(plan, F.col("valid"), target, sinks).alias("reason"),
    )


def run_events(log: DataFrame) -> DataFrame:
    """Run events of a log: msg_id, received_at, plan_id, event_time, event_ms, duration_ns, error."""
    return event_parse(log.where(F.col("data").startswith(EVENT_HEADER)))


def event_parse(messages: DataFrame) -> DataFrame:
    """Turn run event messages into typed events.

    Events that are not valid JSON or lack a timestamp are skipped.
    """
    text = F.substr("data", F.lit(len(EVENT_HEADER) + 1))
    events = messages.select(
        "msg_id",
        "received_at",
        F.explode(F.array(parse_strictly(text, EVENT_SCHEMA_DDL))).alias("parsed"),
    )
    intact = events.where(parsed_intact(F.col("parsed"))).withColumn("e", parsed_value(F.col("parsed")))
    return intact.where(F.col("e.timestamp").isNotNull()).select(
        "msg_id",
        "received_at",
        F.col("e.planId").alias("plan_id"),
        F.timestamp_millis(F.col("e.timestamp")).alias("event_time"),
        F.col("e.timestamp").alias("event_ms"),
        F.col("e.durationNs").alias("duration_ns"),
        F.col("e.error").alias("error"),
    )
