"""Validation errors as Spark values.

Every validated row carries ``_errors``: an array of ``struct<loc, code, msg>``,
never null and empty for a valid row. ``loc`` is a dotted path such as
``owner.email`` or ``favorite_numbers.2``; ``$`` stands for the whole record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR_TYPE = T.StructType(
    [
        T.StructField("loc", T.StringType(), True),
        T.StructField("code", T.StringType(), True),
        T.StructField("msg", T.StringType(), True),
    ]
)
ERRORS_TYPE = T.ArrayType(ERROR_TYPE, False)

# Error codes, in the order a field is checked.
CODES = (
    "json_invalid",
    "type",
    "missing",
    "null",
    "gt",
    "ge",
    "lt",
    "le",
    "min_length",
    "max_length",
    "pattern",
    "decimal_places",
    "decimal_digits",
    "email",
    "url",
    "extra",
    "rule",
)


def as_col(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def error(loc: Column | str, code: Column | str, msg: Column | str) -> Column:
    """One error struct."""
    return F.struct(
        as_col(loc).cast("string").alias("loc"),
        as_col(code).cast("string").alias("code"),
        as_col(msg).cast("string").alias("msg"),
    )


def no_error() -> Column:
    return F.lit(None).cast(ERROR_TYPE)


def no_errors() -> Column:
    return F.array().cast(ERRORS_TYPE)


def one(err: Column) -> Column:
    """Wrap a nullable error struct as an array of zero or one element.

    Built with ``when`` rather than a higher-order function so the projection
    stays inside whole-stage code generation.
    """
    return F.when(err.isNotNull(), F.array(err)).otherwise(no_errors())


def concat_errors(parts: list[Column]) -> Column:
    if not parts:
        return no_errors()
    if len(parts) == 1:
        return parts[0]
    return F.concat(*parts)


def join_loc(prefix: Column | str | None, name: Column | str) -> Column:
    if prefix is None:
        return as_col(name)
    if isinstance(prefix, str) and isinstance(name, str):
        return F.lit(prefix + name)
    return F.concat(as_col(prefix), as_col(name))


def error_strings(errors: Column) -> Column:
    """Sorted distinct ``loc:code`` strings of an error array."""
    return F.array_sort(
        F.array_distinct(F.transform(errors, lambda e: F.concat(e["loc"], F.lit(":"), e["code"])))
    )


def message(code: str, detail: str | None = None) -> str:
    """Readable text for a code; never includes the rejected value."""
    texts = {
        "json_invalid": "Input is not exactly one JSON object",
        "type": "Input should be a valid {d}",
        "missing": "Field required",
        "null": "Input should not be null",
        "gt": "Input should be greater than {d}",
        "ge": "Input should be greater than or equal to {d}",
        "lt": "Input should be less than {d}",
        "le": "Input should be less than or equal to {d}",
        "min_length": "Input should have at least {d}",
        "max_length": "Input should have at most {d}",
        "pattern": "String should match pattern '{d}'",
        "decimal_places": "Decimal input should have no more than {d} decimal places",
        "decimal_digits": "Decimal input should have no more than {d} digits",
        "email": "Value is not a valid email address",
        "url": "Input should be a valid HTTP or HTTPS URL",
        "extra": "Extra inputs are not permitted",
        "rule": "{d}",
    }
    return texts[code].format(d=detail if detail is not None else "")
