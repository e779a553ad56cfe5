"""Text formats of the metadata catalog: dataset URNs, edge items and mutations."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalog text formats. <name>, <down>, <up> and <edges> mark where values go;
# the spacing inside the edge item and the mutations is the catalog's own.
DATASET_URN = "urn:li:dataset:(urn:li:dataPlatform:hive,<name>,PROD)"
PLATFORM_URN = "urn:li:dataPlatform:hive"
EDGE_ITEM = '{downstreamUrn: "<down>",upstreamUrn :  "<up>"}'
REMOVE_MUTATION = "mutation updateLineage { updateLineage( input:{ edgesToAdd : [],edgesToRemove: [<edges>]})}"
ADD_MUTATION = "mutation updateLineage { updateLineage( input:{ edgesToAdd : [<edges>],edgesToRemove: []})}"

_SLOT = re.compile(r"<(\w+)>")


def fill(template: str, **values: Column) -> Column:
    """Concatenate a template's text with the given columns in its slots; null stays null."""
    parts: list[Column] = []
    pieces = _SLOT.split(template)
    for i, piece in enumerate(pieces):
        if i % 2:
            parts.append(values[piece])
        elif piece:
            parts.append(F.lit(piece))
    return F.concat(*parts)


def dataset_urn(name: Column | str) -> Column:
    """URN of a ``db.table`` name; null stays null."""
    return fill(DATASET_URN, name=F.col(name) if isinstance(name, str) else name)


def quoted_text(value: Column) -> Column:
    """Escape backslashes and double quotes so the value fits in a quoted string."""
    return F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))


def edge_item(downstream_urn: Column, upstream_urn: Column) -> Column:
    """One edge in the catalog's edge text, URNs escaped."""
    return fill(EDGE_ITEM, down=quoted_text(downstream_urn), up=quoted_text(upstream_urn))


def lineage_mutation(edge_text: Column, step: Column) -> Column:
    """Mutation text: step 0 removes the edges, step 1 adds them."""
    return F.when(step == 0, fill(REMOVE_MUTATION, edges=edge_text)).otherwise(
        fill(ADD_MUTATION, edges=edge_text)
    )


def graphql_envelope(query: Column) -> Column:
    """JSON body ``{"query": ..., "variables": {}}``, escaped by ``to_json``."""
    return F.to_json(
        F.struct(query.alias("query"), F.create_map().cast("map<string,string>").alias("variables"))
    )
