"""Streaming sign-up jobs over the payload table read as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordguard import models
from recordguard.storage import run_dir
from recordguard.streaming import ingest

CLEAN_COLUMNS = ["payload_id", "received_at", "source", "account_ref", *models.USER_FIELDS]


def _payloads(data_dir: str) -> str:
    """The payload table as a pattern, which a file stream accepts for a single file and for a folder of files."""
    return os.path.join(data_dir, "signup_payloads.parque[t]")


def signup_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payloads as a stream into clean and quarantine sinks; return the clean rows.

    The stream is run twice against the same checkpoint: the second run finds
    no new input and must write nothing, as after a restart.
    """
    out = run_dir(spark, "signup_stream")
    checkpoint = os.path.join(out, "checkpoint")
    for _ in range(2):
        stream = ingest.read_stream(spark, _payloads(data_dir))
        ingest.stream_ingest(stream, out, checkpoint)
    return ingest.read_sink(spark, out, valid=True).select(*CLEAN_COLUMNS)


def violation_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly received and invalid payload counts per source, by send time."""
    out = run_dir(spark, "violation_trend")
    checkpoint = os.path.join(out, "checkpoint")
    stream = ingest.read_stream(spark, _payloads(data_dir))
    ingest.run_trend(stream, out, checkpoint)
    return ingest.read_trend(spark, out)
