"""Joins that spread the rows of very common keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HEAVY = 1000


def join_by_key(rows: DataFrame, table: DataFrame, key: str, weight: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per ``key``; ``how`` is ``inner`` or ``left``.

    ``weight`` is a column of ``table`` that says how many rows have the key. At most
    ``MOST_HEAVY`` keys can hold more than that part of all rows. Those are broadcast, so
    that their rows stay where they are instead of meeting in one task; all other keys are
    joined as usual. ``table`` is read several times: pass a written one.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    heavy = F.coalesce(F.col(weight) > total / MOST_HEAVY, F.lit(False))
    few = F.broadcast(table.where(heavy))
    others = rows.join(few.select(key), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(table.where(~heavy), key, how))
