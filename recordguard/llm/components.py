"""Connected components of a link table, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordguard.llm.tables import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each pass takes the smallest label among an id's neighbours and then that
    label's own label, so the passes grow with the logarithm of a chain's length.
    Labels are reduced by partial aggregation: an id with very many links is never
    gathered in one task.
    """
    both = scratch.save(
        links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = scratch.save(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near, labels.id == near.a).select("id", F.col("label").alias("was"), F.least("label", "near").alias("via"))
        onward = labels.select(F.col("id").alias("via"), F.col("label").alias("end"))
        new = scratch.save(stepped.join(onward, "via").select("id", "was", F.least("via", "end").alias("label")), "labels")
        labels = new.select("id", "label")
        if new.where("label != was").isEmpty():
            return labels.withColumnRenamed("label", "component")
