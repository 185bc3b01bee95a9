"""Current-state tables: keep the latest record per key, merged incrementally.

Each merge unions the stored state with new rows and keeps, per key, the row
with the greatest ordering tuple (``max_by``, a partial aggregation, so a hot
key is reduced on every map task before the shuffle). Because the result is a
maximum over a total order, merging is idempotent and order-free: merging the
same rows again, or in slices in any order, gives the same table, and an older
version never replaces a newer one.

A distinct count per key (e.g. payloads per account) is kept exactly through a
second table of distinct (key, member) pairs rather than a list in the row, so
no key ever holds an unbounded collection.
"""

from __future__ import annotations

import os
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple."""
    payload = [c for c in rows.columns if c != key]
    ordering = F.struct(*[F.col(f"`{c}`") for c in order])
    best = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in payload]), ordering).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in payload])


class CurrentTable:
    """A keyed current-state table stored as versioned Parquet folders under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order: Sequence[str],
        member: str | None = None,
        count_name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.order = list(order)
        self.member = member
        self.count_name = count_name
        self.version = self._latest()

    def _latest(self) -> int:
        """The last complete version stored under ``path``, 0 if there is none."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return 0
        names = [s.getPath().getName() for s in files.listStatus(root)]
        done = self.spark._jvm.org.apache.hadoop.fs.Path
        versions = sorted((int(n[1:]) for n in names if n[:1] == "v" and n[1:].isdigit()), reverse=True)
        return next((v for v in versions if files.exists(done(os.path.join(self._dir(v, "current"), "_SUCCESS")))), 0)

    def _dir(self, version: int, part: str) -> str:
        return os.path.join(self.path, f"v{version:06d}", part)

    def merge(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table, writing a new version.

        The rows are written first, so that what computes them runs once.
        """
        incoming = os.path.join(self.path, "incoming", uuid.uuid4().hex)
        rows.write.parquet(incoming)
        rows = self.spark.read.schema(rows.schema).parquet(incoming)
        state = rows
        pairs = rows.select(self.key, self.member).distinct() if self.member else None
        if self.version:
            prev = self.spark.read.parquet(self._dir(self.version, "current"))
            state = prev.unionByName(rows, allowMissingColumns=True)
            if self.member:
                prev_pairs = self.spark.read.parquet(self._dir(self.version, "members"))
                pairs = prev_pairs.unionByName(pairs).distinct()
        current = latest_per_key(state.select(*rows.columns), self.key, self.order)
        nxt = self.version + 1
        if self.member:
            pairs.write.mode("overwrite").parquet(self._dir(nxt, "members"))
        current.write.mode("overwrite").parquet(self._dir(nxt, "current"))  # last: it marks the version complete
        self.version = nxt

    def read(self) -> DataFrame:
        """The current table; with ``member`` set, plus the exact distinct member count per key."""
        current = self.spark.read.parquet(self._dir(self.version, "current"))
        if not self.member:
            return current
        counts = (
            self.spark.read.parquet(self._dir(self.version, "members"))
            .groupBy(self.key)
            .agg(F.count(F.lit(1)).alias(self.count_name))
        )
        return current.join(counts, self.key, "left")
