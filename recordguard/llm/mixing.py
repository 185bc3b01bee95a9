"""Mixing sources to target weights by systematic sampling.

Within its source every document expects ``target / source size`` copies. The
documents stand in a line, smallest first; each takes the stretch of its
expected copies, and it is taken once for every whole number, moved by one
random offset per source, that falls into its stretch. A source therefore
yields its target up to the spread of sizes between neighbours.

Only DataFrame functions are used. The line is never sorted as a whole: sources
are cut into cells of similar size and bounded row count, the cells' row counts
are summed along the line, and places are counted inside each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordguard.llm.tables import Scratch, hash_share

CELL_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size`` rows (one per source).

    The sources, ordered by code point with null last, take ``weights`` in turn
    and together ``share`` times all sizes. No target exceeds ``most`` times its
    source's size; what a limited source leaves goes to the others by weight.
    Sources that reach their limit are those with the least limit per weight. Taking
    them away one by one raises the others' common level until the right ones are
    gone and lowers it afterwards, so the largest level is the right one.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    level = F.col("limit") / F.col("weight")
    order = Window.orderBy(level, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rated = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("onward", F.sum("weight").over(onward))
        .withColumn("common", F.max(F.col("left") / F.col("onward")).over(everything))
    )
    target = F.least("limit", F.col("common") * F.col("weight"))
    return rated.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """One row per document: key, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    ``size`` counts words, ``target`` is the number of words wanted of the
    document's source, ``copies`` how often the document is taken (at most
    ``most``, rounded up) and ``taken`` its words in the mix. Null is a source of
    its own. A source without words has target 0 and gives nothing. ``key`` must
    be unique and not null; reruns give the same mix. Other columns are ignored.
    An empty table gives an empty result.
    """
    scratch = Scratch(docs, "mixing")
    sized = scratch.save(
        docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes"
    )
    band = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    banded = sized.withColumn("band", band)
    bands = banded.groupBy("source", "band").agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    per_source = targets(bands.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rates = bands.withColumnRenamed("source", "s").join(per_source, F.col("s").eqNullSafe(F.col("source"))).select(
        "source", "band", "source_size", "target", F.ceil(F.col("rows") / CELL_ROWS).alias("parts")
    )
    placed = scratch.save(
        banded.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.band") == F.col("r.band")))
        .select("id", "d.source", "size", "d.band", "source_size", "target", F.floor(hash_share(F.col("id"), seed) * F.col("parts")).alias("part")),
        "cells",
    )
    cell = ["source", "band", "part"]
    counts = placed.groupBy(*cell).agg(F.count("*").alias("rows"))
    line = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_{c}") for c in cell], F.coalesce(F.sum("rows").over(line), F.lit(0)).alias("before"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("band") == F.col("_band")) & (F.col("part") == F.col("_part"))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = hash_share(F.coalesce("source", F.lit("")), seed + 1)
    ranked = placed.withColumn("place", place).join(starts, same).withColumn("place", F.col("place") + F.col("before"))
    copies = F.floor(F.col("place") * expected + offset) - F.floor((F.col("place") - 1) * expected + offset)
    return ranked.withColumn("copies", copies.cast("long")).select(
        F.col("id").alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
