"""Coercion of raw values to declared scalar types.

Raw values come either as variants (parsed JSON) or as typed columns. Lax mode
converts compatible values (``"42"`` to 42); strict mode accepts only values of
the declared kind. Spark's own casts are too lenient for this (``'1.5d'`` casts
to a double, ``try_variant_get`` truncates 1.5 to 1 and turns ``true`` into 1),
so every conversion is guarded by the value's kind and a regular expression.

A value that does not convert becomes null. Decimals are judged by the digits of
their text, before anything could round them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordguard.contract import Decimal
from recordguard.functions.checks import decimal_code
from recordguard.functions.kinds import is_numeric_schema

INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
FLOAT_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")
WHOLE_TEXT = r"^(-?[0-9]+)(\.0*)?$"
LONG_LIMIT = 9.223372036854775807e18


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def _vget(v: Column, dtype: str) -> Column:
    return F.try_variant_get(v, "$", dtype)


def _whole_double_to_long(x: Column) -> Column:
    ok = (~F.isnan(x)) & (x == F.floor(x)) & (F.abs(x) < F.lit(LONG_LIMIT))
    return F.when(ok, x.cast("bigint"))


def _whole_text_to_long(text: Column) -> Column:
    """Decimal text to bigint; null when it has a fraction or is out of range."""
    return F.regexp_extract(text, WHOLE_TEXT, 1).try_cast("bigint")


def decimal_from_variant(v: Column, schema: Column, strict: bool) -> tuple[Column, Column]:
    """Text of a JSON number, and whether the value's kind is accepted at all."""
    number = schema.isin("BIGINT") | schema.startswith("DECIMAL")
    if strict:
        return F.when(number, F.to_json(v)), number
    number = number | schema.isin("DOUBLE", "FLOAT")
    text = F.when(schema == "STRING", F.regexp_extract(_vget(v, "string"), FLOAT_TEXT, 1)).when(number, F.to_json(v))
    return text, number | ((schema == "STRING") & (text != ""))


def decimal_from_typed(c: Column, dtype: T.DataType, strict: bool) -> tuple[Column, Column]:
    """Text of a typed number, and whether the value is accepted at all."""
    text, accepted = c.cast("string"), F.lit(False)
    if isinstance(dtype, (T.IntegralType, T.DecimalType)):
        accepted = F.lit(True)
    elif not strict and isinstance(dtype, T.FractionalType):
        accepted = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    elif not strict and isinstance(dtype, T.StringType):
        text = F.regexp_extract(c, FLOAT_TEXT, 1)
        accepted = text != ""
    else:
        text = _null("string")
    return text, accepted


def settle_decimal(text: Column, accepted: Column, parts: list[Column], target: Decimal) -> tuple[Column, Column]:
    """Value and code of a decimal field from its text and that text's :func:`decimal_parts`.

    Pass materialised columns: they are read several times.
    """
    code = F.when(~accepted, F.lit("type")).otherwise(decimal_code(*parts, target.precision, target.scale))
    return F.when(code.isNull(), text.try_cast(target.spark_type())), code


def from_variant(v: Column, schema: Column, target, strict: bool) -> Column:
    """Convert a non-null variant ``v`` whose type name is ``schema``."""
    is_int = schema == "BIGINT"
    is_dec = schema.startswith("DECIMAL")
    is_dbl = schema.isin("DOUBLE", "FLOAT")
    is_str = schema == "STRING"
    is_bool = schema == "BOOLEAN"

    if target in ("string", "email", "http_url"):
        return F.when(is_str, _vget(v, "string"))

    if target == "bigint":
        if strict:
            value = F.when(is_int, _vget(v, "bigint"))
        else:
            text = _vget(v, "string")
            value = (
                F.when(is_int, _vget(v, "bigint"))
                .when(is_dec, _whole_text_to_long(F.to_json(v)))
                .when(is_dbl, _whole_double_to_long(_vget(v, "double")))
                .when(is_str, F.regexp_extract(text, INT_TEXT, 1).try_cast("bigint"))
            )
        return value

    if target == "double":
        numeric = _vget(v, "double")
        if strict:
            value = F.when(is_numeric_schema(schema), numeric)
        else:
            text = F.regexp_extract(_vget(v, "string"), FLOAT_TEXT, 1)
            value = F.when(is_numeric_schema(schema), numeric).when(
                is_str & (text != ""), text.try_cast("double")
            )
        finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        value = F.when(finite, value)
        return value

    if target == "boolean":
        if strict:
            value = F.when(is_bool, _vget(v, "boolean"))
        else:
            word = F.lower(_vget(v, "string"))
            as_int = _vget(v, "bigint")
            value = (
                F.when(is_bool, _vget(v, "boolean"))
                .when(is_int & (as_int == 1), F.lit(True))
                .when(is_int & (as_int == 0), F.lit(False))
                .when(is_str & word.isin(*TRUE_WORDS), F.lit(True))
                .when(is_str & word.isin(*FALSE_WORDS), F.lit(False))
            )
        return value

    raise TypeError(f"not a scalar contract type: {target!r}")


def from_typed(c: Column, dtype: T.DataType, target, strict: bool) -> Column:
    """Convert a non-null typed column value ``c`` of Spark type ``dtype``."""
    integral = isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    fractional = isinstance(dtype, (T.FloatType, T.DoubleType))
    is_dec = isinstance(dtype, T.DecimalType)
    is_str = isinstance(dtype, T.StringType)

    if target in ("string", "email", "http_url"):
        if is_str:
            return c
        return _null("string")

    if target == "bigint":
        if integral:
            return c.cast("bigint")
        if strict:
            return _null("bigint")
        if is_dec:
            value = _whole_text_to_long(c.cast("string"))
        elif fractional:
            value = _whole_double_to_long(c.cast("double"))
        elif is_str:
            value = F.regexp_extract(c, INT_TEXT, 1).try_cast("bigint")
        else:
            value = _null("bigint")
        return value

    if target == "double":
        # A typed double keeps NaN; range checks reject it.
        if integral or fractional or is_dec:
            return c.cast("double")
        if strict or not is_str:
            return _null("double")
        text = F.regexp_extract(c, FLOAT_TEXT, 1)
        value = F.when(text != "", text.try_cast("double"))
        value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
        return value

    if target == "boolean":
        if isinstance(dtype, T.BooleanType):
            return c
        if strict:
            return _null("boolean")
        if integral:
            value = F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))
        elif is_str:
            word = F.lower(c)
            value = F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))
        else:
            value = _null("boolean")
        return value

    raise TypeError(f"not a scalar contract type: {target!r}")
