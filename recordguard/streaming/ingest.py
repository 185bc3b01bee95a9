"""Validation of sign-up payloads as a stream.

``stream_ingest`` validates each micro-batch exactly as the batch job does and
writes it, partitioned by validity, into a folder named by the batch id. A
replayed batch (after a failure or restart from the checkpoint) has the same id
and the same rows, so its write overwrites itself: no row is lost or written
twice. No state is kept across rows.

``violation_trend`` counts received and invalid payloads per hour of client
send time and source. Rows received more than 24 hours after they were sent
are left out by rule, not by timing, so the result does not depend on how the
input is cut into batches. Each batch writes its own counts under its batch id,
and readers add them up: no watermark can drop a row, whatever order files or
client clocks come in. Once all available input is read, every window is final
and is published once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordguard import models
from recordguard.operators.report import VALID, valid_partition
from recordguard.operators.validate import ERRORS, validate_json
from recordguard.sources.tables import SCHEMAS

KEEP = ["payload_id", "received_at", "sent_at", "source", "account_ref"]
LATE_AFTER_HOURS = 24
BATCH_BYTES = 4 << 30
TREND = "window_start timestamp_ntz, source string, n_rows bigint, n_invalid bigint"


def read_stream(spark: SparkSession, path: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Sign-up files under ``path`` as a stream, in file order, with the declared schema.

    A batch takes as many files as fit in ``bytes_per_batch``, at least one. Planning and
    committing a batch takes seconds, and a batch of one small file keeps few cores busy.
    """
    return spark.readStream.schema(SCHEMAS["signup_payloads"]).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def judged(payloads: DataFrame) -> DataFrame:
    """Validated payloads with their ``_valid`` flag; rejected rows keep only their key, arrival time and errors."""
    v = validate_json(payloads, "payload", models.USER, keep=KEEP).withColumn(VALID, F.size(ERRORS) == 0)
    always = ("payload_id", "received_at", ERRORS, VALID)
    return v.select(*[c if c in always else F.when(F.col(VALID), F.col(c)).alias(c) for c in v.columns])


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(out_dir, "batches", f"batch_id={batch_id}")
        judged(batch).write.mode("overwrite").partitionBy(VALID).parquet(target)

    return write


def stream_ingest(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run the validation stream over all available input, then stop."""
    q = (
        stream.writeStream.foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_sink(spark: SparkSession, out_dir: str, valid: bool) -> DataFrame:
    """The clean (``valid``) or quarantine rows written so far."""
    schema = judged(spark.createDataFrame([], SCHEMAS["signup_payloads"])).schema.add("batch_id", "long")
    rows = spark.read.schema(schema).parquet(os.path.join(out_dir, "batches"))
    side = valid_partition() if valid else ~valid_partition()
    return rows.where(side).drop(VALID, "batch_id")


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Received and invalid payloads per hour of send time and source, late rows left out."""
    on_time = rows.where(
        F.col("sent_at").isNotNull()
        & (F.col("received_at") <= F.col("sent_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"))
    )
    v = validate_json(on_time, "payload", models.USER, keep=["sent_at", "source"])
    v = v.select("sent_at", "source", (F.size(ERRORS) > 0).alias("invalid"))
    counts = v.groupBy(F.window("sent_at", "1 hour"), "source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("invalid").alias("n_invalid")
    )
    return counts.select(F.col("window")["start"].alias("window_start"), "source", "n_rows", "n_invalid")


def run_trend(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write each batch's counts under its batch id (replays overwrite), then publish the windows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        hourly_counts(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "counts", f"batch_id={batch_id}"))

    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    counts = stream.sparkSession.read.schema(TREND).parquet(os.path.join(out_dir, "counts"))
    total = counts.groupBy("window_start", "source").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_invalid").alias("n_invalid"))
    total.write.mode("overwrite").parquet(os.path.join(out_dir, "windows"))


def read_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published windows."""
    return spark.read.schema(TREND).parquet(os.path.join(out_dir, "windows"))
