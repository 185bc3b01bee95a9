"""Small invented input tables for tests of whole jobs."""

import uuid

from recordguard.sources.tables import SCHEMAS
from recordguard.storage import run_dir


def folder(spark, **tables):
    """A folder with the given tables; each is a list of rows."""
    out = run_dir(spark, f"test-{uuid.uuid4().hex}")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return out


def by_key(df, *keys):
    """Rows as plain tuples without their keys, by key."""
    return {tuple(r[k] for k in keys): tuple(v for c, v in r.asDict().items() if c not in keys) for r in df.collect()}
