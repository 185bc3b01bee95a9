"""Serialising validated records.

``dump_json`` writes one compact JSON object per row with keys in declared
order and nulls kept. Spark's ``to_json`` drops null fields and prints large
doubles in exponent form, so documents are assembled from per-value JSON
fragments: strings and lists through ``to_json``, doubles as plain decimal
text, decimals as strings with their fixed scale.
"""

from __future__ import annotations

import json

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordguard.contract import Contract, Decimal, Field, spark_type


def json_fragment(c: Column) -> Column:
    """JSON text of one value (string, number, boolean, list or struct); ``null`` for null."""
    text = F.to_json(F.array(c))
    return F.substr(text, F.lit(2), F.length(text) - 2)


def plain_double(x: Column) -> Column:
    """Shortest round-trip text of a double in plain decimal form, always with a fraction.

    Java prints ``1.0E7`` where a decimal form ``10000000.0`` is wanted; the
    exponent is applied to the digit string instead.
    """
    t = x.cast("string")
    m = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(t, m, 1)
    digits = F.concat(F.regexp_extract(t, m, 2), F.regexp_replace(F.regexp_extract(t, m, 3), "0+$", ""))
    exp = F.regexp_extract(t, m, 4).cast("int")
    n = F.length(digits)
    # exponent >= 0: integer part is the first exp+1 digits (zero padded).
    int_pos = F.rpad(digits, F.greatest(n, exp + 1), "0")
    int_part = F.substring(int_pos, 1, exp + 1)
    frac_pos = F.substring(int_pos, exp + 2, 1 << 30)
    frac_pos = F.when(frac_pos == "", F.lit("0")).otherwise(frac_pos)
    positive = F.concat(sign, int_part, F.lit("."), frac_pos)
    # exponent < 0: 0.000ddd
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci = t.rlike(m)
    return (
        F.when(x.isNull(), F.lit(None))
        .when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None))
        .when(sci, F.when(exp >= 0, positive).otherwise(negative))
        .otherwise(t)
    )


def value_json(c: Column, t: object) -> Column:
    """JSON text of a validated value of contract type ``t``."""
    if t == "double":
        return F.coalesce(plain_double(c), F.lit("null"))
    if isinstance(t, Decimal):
        return json_fragment(c.cast("string"))
    return json_fragment(c)


def described(c: Column, f: Field, name: str) -> Column:
    """The column under ``name``, with the field's title and description as column metadata."""
    notes = {"title": f.title, "comment": f.description}
    return c.alias(name, metadata={k: v for k, v in notes.items() if v})


def dump_json(df: DataFrame, contract: Contract, keep: Sequence[str] = (), by_alias: bool = False) -> DataFrame:
    """``keep`` columns plus ``json``: each row as one compact JSON object in field order, then computed values."""
    parts: list[Column] = [F.lit("{")]
    for i, f in enumerate(contract.fields):
        if i:
            parts.append(F.lit(","))
        name = f.output_name(by_alias)
        parts.append(F.lit(json_fragment_literal(name) + ":"))
        parts.append(value_json(F.col(f"`{f.name}`"), f.type))
    for c in contract.computed:
        if c.dump:
            parts += [F.lit("," + json_fragment_literal(c.name) + ":"), json_fragment(F.col(f"`{c.name}`"))]
    parts.append(F.lit("}"))
    return df.select(*[F.col(f"`{k}`") for k in keep], F.concat(*parts).alias("json"))


def json_fragment_literal(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)


def dump_records(df: DataFrame, contract: Contract, keep: Sequence[str] = (), by_alias: bool = False) -> DataFrame:
    """Declared fields in order, under field names or aliases, with contract types; then computed values.

    Titles and descriptions become column metadata, which written tables keep.
    """
    cols = [F.col(f"`{k}`") for k in keep]
    for f in contract.fields:
        cols.append(described(F.col(f"`{f.name}`").cast(spark_type(f.type)), f, f.output_name(by_alias)))
    cols += [F.col(f"`{c.name}`") for c in contract.computed if c.dump]
    return df.select(*cols)

