"""Where jobs write their tables, and plan helpers shared by all jobs.

Jobs that write (clean and quarantine tables, current-state tables, stream
sinks) write under a run folder inside the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. Each run takes a fresh folder, so reruns never touch
another run's files and nothing is deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
SPREAD_KEY = "spark.recordguard.inputPartitions"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. When it
    is unset in a local session, a private folder is created and registered.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="recordguard-")
        spark.conf.set(CHECKPOINT_KEY, path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds.

    Written as a generator rather than a filter: a filter on a computed column
    is pushed below the projection that computes it, which copies the whole
    expression (a JSON parse, a validation) into the filter and evaluates it
    twice. A generator is not pushed through, so the work runs once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns])))))


def spread(df: DataFrame) -> DataFrame:
    """Spread the input over ``spark.recordguard.inputPartitions`` partitions before CPU-heavy validation.

    The setting is for small tables of few splits. Without it the input keeps its
    splits and is not shuffled.
    """
    wanted = df.sparkSession.conf.get(SPREAD_KEY, None)
    return df.repartition(int(wanted)) if wanted else df
