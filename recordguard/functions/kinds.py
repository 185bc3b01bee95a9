"""JSON value kinds of variant values.

Spark's variant keeps the JSON kind of every value, but not its text: ``34.0``
is stored as ``DECIMAL(2,0)`` and ``1e0`` as ``DOUBLE``. Integer literals that
fit 64 bits are ``BIGINT``; larger integer literals become ``DECIMAL(p,0)`` with
``p >= 19``. A decimal of scale 0 and fewer digits therefore had a fraction
part in its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("missing", "null", "string", "integer", "number", "boolean", "array", "object")


def variant_schema(v: Column) -> Column:
    """Spark's type name of a variant value: BIGINT, DECIMAL(p,s), STRING, ..."""
    return F.schema_of_variant(v)


def kind_of(schema: Column) -> Column:
    """JSON kind from :func:`variant_schema`; null for SQL null (a missing key)."""
    dec_scale0 = schema.rlike(r"^DECIMAL\(\d+,0\)$")
    dec_precision = F.regexp_extract(schema, r"^DECIMAL\((\d+),", 1).cast("int")
    return (
        F.when(schema.isNull(), F.lit(None))
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "BIGINT", "integer")
        .when(dec_scale0 & (dec_precision >= 19), "integer")
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), "number")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise(F.lower(schema))
    )


def is_numeric_schema(schema: Column) -> Column:
    return schema.isin("BIGINT", "DOUBLE", "FLOAT") | schema.startswith("DECIMAL")
