"""Mapping of Spark type names to the catalog's type classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type names and their class.
EXACT_TYPE_CLASSES = {
    "string": "STRING",
    "byte": "NUMBER",
    "short": "NUMBER",
    "integer": "NUMBER",
    "long": "NUMBER",
    "float": "NUMBER",
    "double": "NUMBER",
    "binary": "BYTES",
    "struct": "RECORD",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array": "ARRAY",
    "map": "MAP",
}
# Type-name prefixes and their class.
PREFIX_TYPE_CLASSES = {"decimal": "NUMBER", "timestamp": "TIME"}
UNKNOWN_TYPE_CLASS = "UNKNOWN"


def type_class(native_type: Column) -> Column:
    """Case-sensitive class of a native type name; anything else, null included, is UNKNOWN."""
    expr = None
    for name, cls in EXACT_TYPE_CLASSES.items():
        cond = native_type == F.lit(name)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    for prefix, cls in PREFIX_TYPE_CLASSES.items():
        expr = expr.when(native_type.startswith(prefix), F.lit(cls))
    return expr.otherwise(F.lit(UNKNOWN_TYPE_CLASS))
