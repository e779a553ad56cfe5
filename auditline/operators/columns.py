"""Column-level lineage: which source columns each written column comes from.

A plan links its attributes and expressions by references, and a written column may pass through
any number of them. All references of a plan are inside its message, so they are followed
there, in arrays: each round replaces a node's references by those of the nodes they lead to, which
doubles the length of the paths followed. No plan needs another one's rows, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditline.functions.text import dataset_urn
from auditline.operators.graph import reachable_from
from auditline.operators.plans import parsed_plans, plan_target, read_source

_REFS = "ARRAY<STRUCT<`__attrId`: STRING, `__exprId`: STRING>>"

# The fields of a plan document that lead from written columns to what they derive from.
LINKED_PLAN_DDL = (
    "operations STRUCT<"
    "write: STRUCT<childIds: ARRAY<STRING>, extra: STRUCT<destinationType: STRING>, params: MAP<STRING, STRING>>, "
    "reads: ARRAY<STRUCT<id: STRING, output: ARRAY<STRING>, params: STRUCT<`table`: STRUCT<"
    "identifier: STRUCT<database: STRING, `table`: STRING>>>>>, "
    "other: ARRAY<STRUCT<id: STRING, output: ARRAY<STRING>>>>, "
    f"attributes ARRAY<STRUCT<id: STRING, name: STRING, childRefs: {_REFS}>>, "
    f"expressions STRUCT<functions: ARRAY<STRUCT<id: STRING, childRefs: {_REFS}>>>"
)


def _or_empty(array: Column, element: str) -> Column:
    return F.coalesce(array, F.array().cast(f"array<{element}>"))


def _once(df: DataFrame, name: str, **values: Column) -> DataFrame:
    """Add a struct column whose fields are computed once per row, however often they are used after."""
    return df.withColumn(name, F.explode(F.array(F.struct(*[value.alias(key) for key, value in values.items()]))))


def _position(ids: Column, wanted: Column) -> Column:
    """Place of an id from 0; null if it is null or absent."""
    place = F.array_position(ids, wanted)
    return F.when(place > 0, (place - 1).cast("int"))


def _followed(step: Column) -> Column:
    """Where all paths from each node end, given the nodes one reference away from each.

    A node that refers to itself ends a path. ``n`` nodes need log2(n) rounds, also with cycles.
    """
    further = lambda reached, _: F.transform(
        reached, lambda nodes: F.array_distinct(F.flatten(F.transform(nodes, lambda node: F.get(reached, node))))
    )
    rounds = F.ceil(F.log2(F.size(step) + F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), rounds), step, further)


def column_lineage(log: DataFrame) -> DataFrame:
    """Distinct (msg_id, entity_urn, column_name, source_urn, source_column) of every plan with a target.

    The written columns are the output of the operation that the write names. A column of a read
    table is a source and leads no further. References to ids that the plan lacks,
    constants and reads without a table name give no rows.
    """
    plan = F.col("plan")
    operations, attributes = plan["operations"], plan["attributes"]
    plans = parsed_plans(log, LINKED_PLAN_DDL).where("valid").select("msg_id", plan_target(plan).alias("target"), "plan")
    ids = _once(
        plans.where("target IS NOT NULL"), "ids",
        attributes=_or_empty(attributes["id"], "string"),
        functions=_or_empty(plan["expressions"]["functions"]["id"], "string"),
        written=F.flatten(F.transform(
            F.filter(
                F.concat(
                    _or_empty(F.transform(operations["reads"], lambda r: F.struct(r["id"].alias("id"), r["output"].alias("output"))), "struct<id:string,output:array<string>>"),
                    _or_empty(operations["other"], "struct<id:string,output:array<string>>"),
                ),
                lambda o: F.array_contains(operations["write"]["childIds"], o["id"]) & o["output"].isNotNull(),
            ),
            lambda o: o["output"],
        )),
        read=F.flatten(F.filter(_or_empty(operations["reads"]["output"], "array<string>"), lambda o: o.isNotNull())),
    )
    own = F.col("ids")

    def referred(refs: Column) -> Column:
        nodes = F.transform(refs, lambda r: F.coalesce(
            _position(own["attributes"], r["__attrId"]), F.size(own["attributes"]) + _position(own["functions"], r["__exprId"])
        ))
        return _or_empty(F.filter(nodes, lambda n: n.isNotNull()), "int")

    step = F.concat(
        _or_empty(F.transform(attributes, lambda a, i: F.when(F.array_contains(own["read"], a["id"]), F.array(i)).otherwise(referred(a["childRefs"]))), "array<int>"),
        _or_empty(F.transform(plan["expressions"]["functions"], lambda f: referred(f["childRefs"])), "array<int>"),
    )
    tables = F.transform(attributes, lambda a: F.array_distinct(F.filter(
        F.transform(F.filter(operations["reads"], lambda r: F.array_contains(r["output"], a["id"])), read_source),
        lambda source: source.isNotNull(),
    )))
    traced = _once(ids, "traced", ends=_followed(step), tables=tables, names=attributes["name"])
    ends, names = F.col("traced.ends"), F.col("traced.names")

    def sources(column: Column) -> Column:
        link = lambda end: F.transform(
            F.get(F.col("traced.tables"), end),
            lambda table: F.struct(F.get(names, column).alias("column_name"), table.alias("source"), F.get(names, end).alias("source_column")),
        )
        # only attributes have tables; paths that end in an expression end nowhere
        return F.flatten(F.transform(F.filter(F.get(ends, column), lambda end: end < F.size(names)), link))

    written = F.filter(F.transform(own["written"], lambda w: _position(own["attributes"], w)), lambda i: i.isNotNull())
    links = traced.select("msg_id", "target", F.explode(F.array_distinct(F.flatten(F.transform(written, sources)))).alias("link"))
    return links.select(
        "msg_id", dataset_urn("target").alias("entity_urn"), "link.column_name",
        dataset_urn(F.col("link.source")).alias("source_urn"), "link.source_column",
    )


def column_impact(lineage: DataFrame, urn: str, column: str) -> DataFrame:
    """Every column with data derived from one column, however far: impacted_urn, column_name, hops.

    ``hops`` counts the links on the shortest way. The given column itself appears only if it lies
    on a cycle.
    """
    node = lambda dataset, name: F.struct(dataset.alias("urn"), name.alias("name"))
    edges = lineage.select(
        node(F.col("entity_urn"), F.col("column_name")).alias("downstream_urn"),
        node(F.col("source_urn"), F.col("source_column")).alias("upstream_urn"),
    )
    root = lineage.sparkSession.range(1).select(node(F.lit(urn), F.lit(column)).alias("urn"))
    found = reachable_from(edges, root)
    return found.select(F.col("impacted_urn.urn").alias("impacted_urn"), F.col("impacted_urn.name").alias("column_name"), "hops")
