"""Schema metadata from parsed plans: type dictionary, root attributes, resolved columns.

A plan carries its own type dictionary, so resolving a column's type is a
join within one row. It is done with array functions inside the row: no
shuffle, and a wide plan costs only its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditline.functions.text import PLATFORM_URN
from auditline.functions.types import type_class
from auditline.operators.lineage import dropped_empty, positions

FIELD_NAMES = ("pos", "field_path", "native_type", "type_class", "description")
RECORD_COLUMNS = (
    "entity_urn", "msg_id", "schema_name", "platform", "version", "hash", "raw_schema", "fields",
)


def is_root(attribute: Column) -> Column:
    """An attribute is underived when childRefs is absent, JSON null or empty text."""
    return F.coalesce(attribute["childRefs"], F.lit("")) == F.lit("")


def type_dictionary(parsed: DataFrame) -> DataFrame:
    """msg_id, pos, type_id, native_type for each valid plan's dictionary entries."""
    return parsed.where(F.col("valid")).select(
        "msg_id", F.posexplode("plan.extraInfo.dataTypes").alias("pos", "t")
    ).select("msg_id", "pos", F.col("t.id").alias("type_id"), F.col("t.name").alias("native_type"))


def root_attributes(parsed: DataFrame) -> DataFrame:
    """msg_id, pos (index in the plan's attributes), column_name, type_id of underived attributes."""
    return (
        parsed.where(F.col("valid"))
        .select("msg_id", F.posexplode("plan.attributes").alias("pos", "a"))
        .where(is_root(F.col("a")))
        .select("msg_id", "pos", F.col("a.name").alias("column_name"), F.col("a.dataType").alias("type_id"))
    )


def resolved_columns(plan: Column) -> Column:
    """Array of (column_name, native_type): dictionary order, then attribute order.

    Repeated names stay, an id listed twice repeats its attributes, and
    attributes whose type id is not in the dictionary are dropped.
    """
    roots = F.filter(plan["attributes"], is_root)
    return F.flatten(
        F.transform(
            plan["extraInfo"]["dataTypes"],
            lambda t: F.transform(
                F.filter(roots, lambda a: a["dataType"] == t["id"]),
                lambda a: F.struct(a["name"].alias("column_name"), t["name"].alias("native_type")),
            ),
        )
    )


def resolve_columns(parsed: DataFrame) -> DataFrame:
    """msg_id, pos (0.. gapless), column_name, native_type for every valid plan."""
    exploded = parsed.where(F.col("valid")).select(
        "msg_id", positions(resolved_columns(F.col("plan")), "pos", "c")
    )
    return dropped_empty(exploded).select("msg_id", "pos", "c.column_name", "c.native_type")


def unresolved_columns(parsed: DataFrame) -> DataFrame:
    """Root attributes whose type id is missing from their plan's dictionary."""
    known = F.transform(F.col("plan.extraInfo.dataTypes"), lambda t: t["id"])
    return (
        parsed.where(F.col("valid"))
        .select("msg_id", known.alias("known"), F.posexplode("plan.attributes").alias("pos", "a"))
        .where(is_root(F.col("a")))
        .where(~F.coalesce(F.array_contains(F.col("known"), F.col("a.dataType")), F.lit(False)))
        .select("msg_id", "pos", F.col("a.name").alias("column_name"), F.col("a.dataType").alias("type_id"))
    )


def field_struct(pos: Column, column_name: Column, native_type: Column) -> Column:
    """One schema field from a position, column name and native type."""
    return F.struct(
        pos.cast("int").alias("pos"),
        column_name.alias("field_path"),
        native_type.alias("native_type"),
        type_class(native_type).alias("type_class"),
        F.lit("").alias("description"),
    )


def schema_fields(columns: DataFrame) -> DataFrame:
    """Resolved columns as schema fields: path, native type, type class, empty description."""
    return columns.select(
        "msg_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("column_name").alias("field_path"),
        "native_type",
        type_class(F.col("native_type")).alias("type_class"),
        F.lit("").alias("description"),
    )


def plan_fields(plan: Column) -> Column:
    """The plan's schema fields as an array in pos order, built inside the row."""
    return F.transform(
        resolved_columns(plan), lambda c, i: field_struct(i, c["column_name"], c["native_type"])
    )


def schema_records(parsed_with_target: DataFrame, platform: str = PLATFORM_URN) -> DataFrame:
    """One schema record per valid plan with a target and at least one resolved column.

    Input: parsed plans with ``target`` and ``entity_urn`` columns.
    """
    # The field array comes out of a one-element generator so the size filter
    # below reads it instead of recomputing it.
    built = parsed_with_target.where(F.col("valid") & F.col("target").isNotNull()).select(
        "entity_urn", "msg_id", "target", F.explode(F.array(plan_fields(F.col("plan")))).alias("fields")
    )
    return built.where(F.size("fields") > 0).select(
        "entity_urn",
        "msg_id",
        F.col("target").alias("schema_name"),
        F.lit(platform).alias("platform"),
        F.lit(0).cast("long").alias("version"),
        F.lit("").alias("hash"),
        F.lit("").alias("raw_schema"),
        "fields",
    )


def schema_upsert(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per entity_urn the record with the largest msg_id; on equal msg_id the incoming one wins."""
    both = current.select(*RECORD_COLUMNS, F.lit(False).alias("_incoming")).unionByName(
        incoming.select(*RECORD_COLUMNS, F.lit(True).alias("_incoming"))
    )
    return (
        both.groupBy("entity_urn")
        .agg(
            F.max_by(F.struct(*RECORD_COLUMNS), F.struct(F.col("msg_id"), F.col("_incoming"))).alias("w")
        )
        .select("w.*")
    )


def schema_requests(records: DataFrame) -> DataFrame:
    """Each record as a dataset upsert proposal: msg_id, step 2, entity_urn, JSON body."""
    fields = F.transform(
        F.array_sort(F.col("fields")),
        lambda f: F.struct(
            f["field_path"].alias("fieldPath"),
            f["native_type"].alias("nativeDataType"),
            f["type_class"].alias("type"),
            f["description"].alias("description"),
        ),
    )
    aspect = F.struct(
        F.col("schema_name").alias("schemaName"),
        F.col("platform").alias("platform"),
        F.col("version").alias("version"),
        F.col("hash").alias("hash"),
        F.struct(F.col("raw_schema").alias("rawSchema")).alias("platformSchema"),
        fields.alias("fields"),
    )
    body = F.to_json(
        F.struct(
            F.lit("dataset").alias("entityType"),
            F.col("entity_urn").alias("entityUrn"),
            F.lit("UPSERT").alias("changeType"),
            aspect.alias("aspect"),
        )
    )
    return records.select("msg_id", F.lit(2).alias("step"), "entity_urn", body.alias("body"))


def schema_drift(records: DataFrame) -> DataFrame:
    """Field paths added and removed between consecutive records of each dataset.

    The previous record is found on the narrow (entity_urn, msg_id)
    projection with ``previous_in_key``, which splits a dataset with many
    records over several tasks; the field lists of both records are then
    joined back by msg_id, which spreads evenly.
    """
    from auditline.operators.sequence import previous_in_key

    keys = records.select("entity_urn", "msg_id")
    pairs = previous_in_key(keys, "entity_urn", "msg_id", "prev_msg_id").where(
        F.col("prev_msg_id").isNotNull()
    )
    paths = records.select(
        "msg_id", "entity_urn",
        F.array_distinct(F.transform("fields", lambda f: f["field_path"])).alias("paths"),
    )
    cur = paths.withColumnRenamed("paths", "cur")
    prev = paths.select(
        F.col("msg_id").alias("prev_msg_id"), F.col("entity_urn").alias("prev_urn"), F.col("paths").alias("prev")
    )
    joined = pairs.join(cur, ["entity_urn", "msg_id"]).join(
        prev, (pairs["prev_msg_id"] == prev["prev_msg_id"]) & (pairs["entity_urn"] == prev["prev_urn"])
    )
    diff = joined.select(
        "entity_urn",
        "msg_id",
        pairs["prev_msg_id"].alias("prev_msg_id"),
        F.array_sort(F.array_except("cur", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "cur")).alias("removed"),
    )
    return diff.where((F.size("added") > 0) | (F.size("removed") > 0))


def schema_store_diff(log_records: DataFrame, store: DataFrame) -> DataFrame:
    """Latest log record per dataset against the stored record: new, changed or same."""
    latest = log_records.groupBy("entity_urn").agg(
        F.max_by(F.col("fields"), F.col("msg_id")).alias("fields"), F.max("msg_id").alias("log_msg_id")
    )

    def shape(fields: Column) -> Column:
        return F.transform(F.array_sort(fields), lambda f: F.struct(f["field_path"], f["native_type"]))

    stored = store.select("entity_urn", F.col("msg_id").alias("stored_msg_id"), shape(F.col("fields")).alias("s"))
    joined = latest.select("entity_urn", "log_msg_id", shape(F.col("fields")).alias("l")).join(
        stored, "entity_urn", "left"
    )
    status = (
        F.when(F.col("stored_msg_id").isNull(), F.lit("new"))
        .when(F.col("l").eqNullSafe(F.col("s")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("entity_urn", "log_msg_id", "stored_msg_id", status.alias("status"))


def schema_history(records: DataFrame) -> DataFrame:
    """Every schema record with the msg_id range it was the dataset's current schema.

    valid_to_msg_id is the msg_id of the dataset's next record, or null for
    the record that is still current. The next record is found on the narrow
    (entity_urn, msg_id) projection with ``previous_in_key`` (each record's
    predecessor learns its successor), so a dataset with many records is not
    sent to one task; the field lists are then joined back by msg_id.
    """
    from auditline.operators.sequence import previous_in_key

    pairs = previous_in_key(records.select("entity_urn", "msg_id"), "entity_urn", "msg_id", "prev_msg_id")
    successors = pairs.where(F.col("prev_msg_id").isNotNull()).select(
        F.col("entity_urn").alias("_next_urn"),
        F.col("prev_msg_id").alias("_prev"),
        F.col("msg_id").alias("valid_to_msg_id"),
    )
    joined = records.join(
        successors,
        (records["entity_urn"] == successors["_next_urn"]) & (records["msg_id"] == successors["_prev"]),
        "left",
    )
    return joined.select(
        "entity_urn",
        "schema_name",
        F.col("msg_id").alias("valid_from_msg_id"),
        "valid_to_msg_id",
        F.col("valid_to_msg_id").isNull().alias("is_current"),
        F.size("fields").alias("n_fields"),
        "fields",
    )
