"""Routing and reporting of validation results.

* :func:`error_rows` — one row per error, with the record's key columns.
* :func:`violation_summary` — errors counted by group, path and code.
* :func:`split_write` — clean and quarantine tables written from one pass.
* :func:`enforce` — fail the job on the first invalid row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordguard.functions import errors as E
from recordguard.operators.validate import ERRORS

VALID = "_valid"


def is_valid(errors: Column | None = None) -> Column:
    return F.size(errors if errors is not None else F.col(ERRORS)) == 0


def valid_partition(col: str = VALID) -> Column:
    """True for rows read back from the ``_valid=true`` half of a split table.

    Partition values are read back as text, so the value is compared as text.
    """
    return F.col(col).cast("string") == F.lit("true")


def error_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct error of each row: ``keys``, ``loc``, ``code``, ``msg``."""
    return df.select(*[F.col(f"`{k}`") for k in keys], F.inline(F.array_distinct(F.col(ERRORS))))


def wildcard_indexes(loc: Column) -> Column:
    """Replace list indexes in a path by ``*``: ``employees.3.email`` -> ``employees.*.email``."""
    return F.regexp_replace(loc, r"(^|\.)[0-9]+(?=\.|$)", "$1*")


def violation_summary(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Errors counted per ``by`` columns, path pattern and code.

    Each row counts once per path pattern and code (list indexes folded to
    ``*``); ``n_payloads`` counts distinct ``key`` values. Both aggregates are
    partial (map-side) aggregations, so a hot group never gathers its rows in
    one task.
    """
    per_row = F.array_distinct(
        F.transform(F.col(ERRORS), lambda e: F.struct(wildcard_indexes(e["loc"]).alias("loc"), e["code"].alias("code")))
    )
    exploded = df.select(*[F.col(f"`{b}`") for b in by], F.col(f"`{key}`"), F.inline(per_row))
    return exploded.groupBy(*by, "loc", "code").agg(
        F.count(F.lit(1)).alias("n_errors"), F.countDistinct(key).alias("n_payloads")
    )


def split_write(df: DataFrame, path: str, quarantine_cols: Sequence[str] | None = None) -> DataFrame:
    """Write the clean and quarantine halves of a validated table in one pass.

    Rows are written once, partitioned by ``_valid``; the two halves are the
    partitions ``_valid=true`` and ``_valid=false``. Readers prune to the half
    they need. Returns the whole table with its boolean ``_valid`` column; either
    half may be empty.
    """
    out = df.withColumn(VALID, is_valid())
    if quarantine_cols is not None:
        keep = set(quarantine_cols) | {ERRORS, VALID}
        # Columns not kept for quarantine are nulled there, never copied.
        out = out.select(
            *[
                (F.col(f"`{c}`") if c in keep else F.when(F.col(VALID), F.col(f"`{c}`")).alias(c))
                for c in out.columns
            ]
        )
    out.write.mode("overwrite").partitionBy(VALID).parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def enforce(df: DataFrame, describe: Column | None = None) -> DataFrame:
    """Pass rows through, failing the job on the first row with an error.

    The assertion sits in a filter, so it runs for every row whatever columns
    a caller later selects or counts. The error names the first failing path
    and code.
    """
    first = F.try_element_at(F.col(ERRORS), F.lit(1))
    msg = describe if describe is not None else F.concat(
        F.lit("validation failed: "), first["loc"], F.lit(":"), first["code"], F.lit(" - "), first["msg"]
    )
    checked = df.filter(F.assert_true(is_valid(), msg).isNull())
    return checked.drop(ERRORS)


__all__ = ["error_rows", "violation_summary", "split_write", "enforce", "wildcard_indexes", "is_valid", "E"]
