"""Event payload checks: which event types send properties that break their contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordguard import models
from recordguard.operators.validate import ERRORS, validate_json
from recordguard.sources.tables import read_table
from recordguard.storage import spread


def event_props_breakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of ``props`` against ``k: integer, 0 < k <= 80``, counted per event type, path and code."""
    events = spread(read_table(spark, data_dir, "events"))
    v = validate_json(events, "props", models.EVENT_PROPS, keep=["event_type"])
    errs = v.select("event_type", F.inline(F.col(ERRORS)))
    return errs.groupBy("event_type", "loc", "code").agg(F.count(F.lit(1)).alias("n_errors"))
