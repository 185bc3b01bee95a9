"""Exact copies of texts, found by distributed radix partitioning.

Texts are equal when their UTF-8 bytes are identical after lower-casing A-Z.
All texts start in one group. Each pass splits every group by the next bytes of
its texts; a text alone in its group is done, and so is a group whose texts have
ended. Later passes take sixteen times as many bytes, so that the number of
passes grows with the logarithm of the longest text that has a copy. Bytes are
compared themselves, never a digest of them.

A group is counted with partial aggregation and never gathered in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from recordguard.llm.tables import Scratch
from recordguard.llm.words import lower_ascii

FIRST_BYTES = 64
GROWTH = 16


@F.arrow_udf(BinaryType())
def folded(data: pa.Array) -> pa.Array:
    """The bytes with A-Z in lower case."""
    return lower_ascii(data)


def text_bytes(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept``.

    Of equal texts the document with the largest key stays. A null text counts
    as empty; empty texts are copies of each other. ``key`` must be unique and
    not null. Other columns of ``docs`` are ignored. An empty table gives an
    empty result.
    """
    scratch = Scratch(docs, "exact-copies")
    data = docs.select(F.col(key).alias("id"), text_bytes(text).alias("data"))
    active = None
    done = []
    start, width = 0, FIRST_BYTES
    while True:
        part = F.substring("data", start + 1, width)
        if active is None:
            rows = data.select("id", F.octet_length("data").cast("long").alias("grp"), part.alias("part"))
            rows = rows.select("id", "grp", folded("part").alias("part"))
        else:
            rows = data.select("id", part.alias("part")).join(active, "id")
            rows = rows.select("id", "grp", folded("part").alias("part"))
        rows = scratch.save(rows, f"bytes-{start}")
        groups = rows.groupBy("grp", "part").agg(F.count("*").alias("size"), F.max("id").alias("keep")).where("size > 1")
        split = scratch.save(
            rows.join(groups, ["grp", "part"]).select("id", "keep", "size", (F.octet_length("part") < width).alias("ended")),
            f"groups-{start}",
        )
        done.append(split.where("ended").select("id", "keep", "size"))
        active = split.where(~F.col("ended")).select("id", F.col("keep").alias("grp"))
        if active.isEmpty():
            break
        start, width = start + width, width * GROWTH
    copies = done[0]
    for more in done[1:]:
        copies = copies.unionAll(more)
    return docs.select(F.col(key).alias("id")).join(copies, "id", "left").select(
        F.col("id").alias(key),
        F.coalesce("keep", "id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep", "id") == F.col("id")).alias("kept"),
    )
