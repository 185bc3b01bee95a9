"""Nesting child rows under their parent as an ordered list.

Children are grouped by parent key with ``collect_list`` (a partial
aggregation: each map task pre-combines its share of a parent's children before
the shuffle) and sorted inside the list with ``array_sort`` on a sort-key
struct, so list order is deterministic. The grouped side is then joined to the
parents; parents without children get an empty list, never null. The join
strategy is left to the optimizer and adaptive execution: both sides grow with
the data, so neither is broadcast by force.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    field: str,
    element: Sequence[str],
    sort_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``field``: each parent's children as an ordered ``array<struct<element...>>``.

    ``sort_by`` gives the sort key per child (default: the element itself,
    field by field). Children whose key matches no parent are dropped.
    """
    elem = F.struct(*[F.col(f"`{c}`") for c in element])
    key = F.struct(*sort_by) if sort_by else elem
    grouped = children.groupBy(F.col(f"`{child_key}`").alias("_nest_key")).agg(
        F.array_sort(F.collect_list(F.struct(key.alias("k"), elem.alias("e")))).alias("_nest_list")
    )
    grouped = grouped.select("_nest_key", F.transform("_nest_list", lambda x: x["e"]).alias("_nest_items"))
    joined = parents.join(grouped, parents[parent_key] == grouped["_nest_key"], "left")
    empty = F.array().cast(grouped.schema["_nest_items"].dataType)
    return joined.drop("_nest_key").withColumn(field, F.coalesce(F.col("_nest_items"), empty)).drop("_nest_items")
