"""User-written Python validators, run as Arrow-batched pandas UDFs.

This is the one slow path of the library: prefer column-expression rules
(:class:`recordguard.contract.Rule`). A Python validator takes a value and
returns its replacement, or raises ``ValueError`` (or ``AssertionError``) to
reject it. Rows cross to Python in Arrow batches; the JVM keeps everything
else, and the function is shipped once per task.
"""

from __future__ import annotations

from typing import Any, Callable

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_rule(fn: Callable[[Any], Any], return_type: T.DataType = T.StringType()) -> Callable[[Column], Column]:
    """Wrap ``fn`` as a column function returning ``struct<value, error>``.

    Nulls pass through untouched (value and error null). A raised
    ``ValueError`` or ``AssertionError`` becomes the row's error message.
    """
    schema = T.StructType([T.StructField("value", return_type, True), T.StructField("error", T.StringType(), True)])
    _ship_by_value(fn)

    @F.pandas_udf(schema)
    def run(values: pd.Series) -> pd.DataFrame:
        out_values: list[Any] = []
        out_errors: list[str | None] = []
        for v in values:
            if v is None or (isinstance(v, float) and pd.isna(v)):
                out_values.append(None)
                out_errors.append(None)
                continue
            try:
                out_values.append(fn(v))
                out_errors.append(None)
            except (ValueError, AssertionError) as exc:
                out_values.append(None)
                out_errors.append(str(exc))
        # As objects, so that an integer beside a null isn't turned into a float.
        return pd.DataFrame({"value": out_values, "error": out_errors}, dtype=object)

    return run


def _ship_by_value(fn: Callable[[Any], Any]) -> None:
    """Send this module and the rule's module to Python workers by value.

    Workers then need no installed copy of the library to run the rule.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)


def owner_name_rule(value: str) -> str:
    """An owner's name must contain a space; it is then title-cased."""
    if " " not in value:
        raise ValueError("Owner name must contain a space")
    return value.title()
