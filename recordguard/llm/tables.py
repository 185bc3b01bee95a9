"""Intermediate tables and bounded samples shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordguard.storage import run_dir


class Scratch:
    """A fresh folder in the cluster's shared folder for one run's intermediate tables.

    A written table cuts the lineage and survives lost executors, because every
    executor reads it from shared storage.
    """

    def __init__(self, df: DataFrame, job: str) -> None:
        self.spark = df.sparkSession
        self.path = run_dir(self.spark, job)
        self.saved: dict[str, list[str]] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.path, f"{name}-{uuid.uuid4().hex[:8]}")
        df.write.option("compression", "zstd").parquet(path)
        self.saved.setdefault(name, []).append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """All tables saved under ``name``, as one."""
        return self.spark.read.parquet(*self.saved[name])


def hash_share(key: Column, seed: int) -> Column:
    """A repeatable number from 0 to 1 for each key."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def bounded_sample(df: DataFrame, stratum: str, key: str, size: int, seed: int) -> DataFrame:
    """About ``size`` rows of each value of ``stratum`` (all, if fewer), chosen by a hash of ``key``.

    The strata are few, a list of languages or of labels, so their rates are broadcast
    and no row of ``df`` is shuffled.
    """
    counts = df.groupBy(stratum).count()
    share = F.least(F.lit(1.0), F.lit(float(size)) / F.col("count"))
    rates = counts.select(F.col(stratum).alias("_stratum"), share.alias("_share"))
    chosen = df.join(F.broadcast(rates), F.col(stratum).eqNullSafe(F.col("_stratum"))).where(hash_share(F.col(key), seed) < F.col("_share"))
    return chosen.drop("_stratum", "_share")
