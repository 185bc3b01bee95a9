"""Table-level validation operators.

``validate_json`` checks untyped JSON text, ``validate_table`` typed columns and
``validate_column`` one column against a bare type. Each returns the input's
``keep`` columns, the declared fields, computed columns, ``_fields_set``,
``_extra`` (under the ``allow`` policy only) and ``_errors``.

Each text is parsed once and each key read once. All steps are narrow projections,
so a validation is one pipelined, shuffle-free scan.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordguard.contract import Contract
from recordguard.functions import errors as E
from recordguard.operators.engine import Source, apply_contract, apply_type, column, variant_path
from recordguard.sources.json_payload import object_of, starts_object, wrap_and_parse
from recordguard.storage import keep_rows

OBJ = "_obj"
PARSED = "_parsed"
TEXTS = "_texts"
ERRORS = "_errors"
FIELDS_SET = "_fields_set"
EXTRA = "_extra"
VALID = "_valid"


def _keep_cols(keep: Sequence[str]) -> list[Column]:
    return [F.col(f"`{k}`") for k in keep]


def _observed(df: DataFrame) -> DataFrame:
    """Count rows and invalid rows as the validated rows stream past.

    The counts are available from the query's observed metrics without a
    second scan. The observation also ends the stage of generated code that
    holds the validation, so operators after it (such as exploding errors)
    compile separately and the generated methods stay within the JVM's size
    limit.
    """
    name = f"validation_{uuid.uuid4().hex[:12]}"
    return df.observe(name, F.count(F.lit(1)).alias("rows"), F.count_if(F.size(ERRORS) > 0).alias("invalid"))


def validate_json(
    df: DataFrame,
    text_col: str,
    contract: Contract,
    keep: Sequence[str] = (),
    strict: bool | None = None,
    only_parsed: bool = False,
) -> DataFrame:
    """Validate JSON text in ``text_col`` against ``contract``.

    Text that is not exactly one JSON object gives the single error
    ``$:json_invalid``; such rows have null fields and an empty ``_fields_set``.
    With ``only_parsed`` such rows are dropped instead.
    """
    carried = list(keep)
    if contract.extra == "allow":
        # Numbers lose their written form in the parsed object, so undeclared values come from the text.
        df = df.withColumn(TEXTS, F.from_json(F.col(f"`{text_col}`"), "map<string,string>"))
        carried.append(TEXTS)
    return validate_parsed(parse_payloads(df, text_col, carried, only_parsed), contract, keep, strict)


def validate_parsed(parsed: DataFrame, contract: Contract, keep: Sequence[str] = (), strict: bool | None = None) -> DataFrame:
    """As :func:`validate_json` for objects that :func:`parse_payloads` has parsed.

    Several contracts can be tried on one parse: name ``_obj`` in ``keep`` to pass it on.
    """
    texts = F.col(TEXTS) if TEXTS in parsed.columns else None
    parsed = parsed.withColumn(PARSED, F.col(OBJ).isNotNull())
    out = apply_contract(parsed, Source(variant=F.col(OBJ), texts=texts), contract, keep, strict, carry=[PARSED])
    ok = F.col(PARSED)
    invalid = F.array(E.error("$", "json_invalid", E.message("json_invalid")))
    cols = _keep_cols(keep)
    for name in out.columns[len(keep) + 1 :]:
        c = F.col(f"`{name}`")
        if name == ERRORS:
            cols.append(F.when(ok, c).otherwise(invalid).alias(ERRORS))
        elif name == FIELDS_SET:
            cols.append(F.when(ok, c).otherwise(F.array().cast("array<string>")).alias(FIELDS_SET))
        else:
            cols.append(F.when(ok, c).alias(name))
    return _observed(out.select(*cols))


def parse_payloads(df: DataFrame, text_col: str, keep: Sequence[str] = (), only_parsed: bool = False) -> DataFrame:
    """``keep`` columns plus ``_obj``, the parsed object (null when not one JSON object)."""
    text = F.col(f"`{text_col}`")
    wrapped = df.select(*_keep_cols(keep), wrap_and_parse(text).alias("_wrapped"), starts_object(text).alias("_braced"))
    parsed = wrapped.select(*_keep_cols(keep), object_of(F.col("_wrapped"), F.col("_braced")).alias(OBJ))
    if only_parsed:
        parsed = keep_rows(parsed, F.col(OBJ).isNotNull())
    return parsed


def key_present(obj: Column, key: str) -> Column:
    """True when the JSON object has ``key`` (exact name), whatever its value."""
    return F.try_variant_get(obj, variant_path(key), "variant").isNotNull()


def validate_table(
    df: DataFrame,
    contract: Contract,
    keep: Sequence[str] = (),
    strict: bool | None = None,
    null_as_missing: bool = False,
) -> DataFrame:
    """Validate typed columns of ``df``; a column absent from ``df`` is a missing field.

    In a typed table a SQL NULL is an explicit null, so it never takes a default. With
    ``null_as_missing`` it counts as not supplied, for sources that can't tell the two
    apart; a null element of a list stays an explicit null.
    Columns that are neither declared nor in ``keep`` are extra keys.
    """
    names = tuple(c for c in df.columns if c not in keep)
    source = Source(schema=df.schema, get=column, open_names=names, null_as_missing=null_as_missing)
    return _observed(apply_contract(df, source, contract, keep, strict))


def validate_column(
    df: DataFrame,
    name: str,
    type_: object,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Validate one typed column against a bare type, such as a list of records.

    Paths start at the value itself: ``$`` for the value, ``1.email`` inside
    the second element of a list.
    """
    return _observed(apply_type(df, name, type_, keep, strict))


def is_valid(errors: Column | str = ERRORS) -> Column:
    e = F.col(errors) if isinstance(errors, str) else errors
    return F.size(e) == 0


def with_error_strings(df: DataFrame, name: str = "errors") -> DataFrame:
    return df.withColumn(name, E.error_strings(F.col(ERRORS)))


__all__ = [
    "validate_json",
    "validate_parsed",
    "validate_table",
    "validate_column",
    "is_valid",
    "with_error_strings",
    "ERRORS",
    "FIELDS_SET",
    "EXTRA",
    "VALID",
]

